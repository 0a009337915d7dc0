SELECT prompt_id,
    min(prompt_id) OVER (PARTITION BY regexp_extract_all(lower(prompt_text), '[^\t-\r\pZ]+'))
        AS first_prompt_id
FROM clean_prompts
QUALIFY prompt_id > first_prompt_id
