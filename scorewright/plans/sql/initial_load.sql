SELECT table_name, rows_read, rows_read - rows_loaded AS rows_rejected, rows_loaded
FROM (VALUES
    ('llm_models', (SELECT count(*) FROM llm_models), (SELECT count(*) FROM loaded_models)),
    ('prompts', (SELECT count(*) FROM prompts), (SELECT count(*) FROM loaded_prompts)),
    ('ai_responses', (SELECT count(*) FROM ai_responses), (SELECT count(*) FROM loaded_responses)),
    ('evaluators', (SELECT count(*) FROM evaluators), (SELECT count(*) FROM loaded_evaluators)),
    ('evaluation_criteria',
        (SELECT count(*) FROM evaluation_criteria), (SELECT count(*) FROM loaded_criteria)),
    ('evaluations', (SELECT count(*) FROM evaluations), (SELECT count(*) FROM loaded_evaluations))
) counts(table_name, rows_read, rows_loaded)
