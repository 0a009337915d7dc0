SELECT *
FROM (VALUES
    ('prompts', (SELECT count(*) FROM prompts)),
    ('ai_responses', (SELECT count(*) FROM ai_responses)),
    ('evaluators', (SELECT count(*) FROM evaluators)),
    ('evaluations', (SELECT count(*) FROM evaluations))
) counts(table_name, count)
