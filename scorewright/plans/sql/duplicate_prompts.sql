SELECT *
FROM (SELECT prompt_text, count(*) AS num_copies FROM prompts GROUP BY ALL)
WHERE num_copies > 1
