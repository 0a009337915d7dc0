SELECT table_name, rows_before, rows_before - rows_after AS rows_deleted, rows_changed, rows_after
FROM (VALUES
    ('prompts',
        (SELECT count(*) FROM prompts),
        (SELECT count(*) FROM (FROM clean_prompts EXCEPT FROM prompts)),
        (SELECT count(*) FROM clean_prompts)),
    ('ai_responses',
        (SELECT count(*) FROM ai_responses),
        (SELECT count(*) FROM (FROM clean_responses EXCEPT FROM ai_responses)),
        (SELECT count(*) FROM clean_responses)),
    ('evaluations',
        (SELECT count(*) FROM evaluations),
        (SELECT count(*) FROM (FROM clean_evaluations EXCEPT FROM evaluations)),
        (SELECT count(*) FROM clean_evaluations))
) counts(table_name, rows_before, rows_changed, rows_after)
