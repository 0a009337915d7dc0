SELECT submission_id,
    (SELECT coalesce(max(prompt_id), 0) FROM prompts)
        + row_number() OVER (ORDER BY submission_id) AS prompt_id,
    prompt_text, category, difficulty_level, TIMESTAMP '2026-02-01' AS created_at
FROM valid_prompts
