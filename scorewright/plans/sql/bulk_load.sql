SELECT table_name, rows_before, sent - valid AS rows_rejected, valid - inserted AS rows_skipped,
    inserted AS rows_inserted, rows_before + inserted AS rows_after
FROM (VALUES
    ('evaluators',
        (SELECT count(*) FROM evaluators),
        (SELECT count(DISTINCT submission_id) FROM incoming_evaluators),
        (SELECT count(*) FROM valid_evaluators),
        (SELECT count(*) FROM valid_evaluators)),
    ('prompts',
        (SELECT count(*) FROM prompts),
        (SELECT count(DISTINCT submission_id) FROM incoming_prompts),
        (SELECT count(*) FROM valid_prompts),
        (SELECT count(*) FROM valid_prompts)),
    ('ai_responses',
        (SELECT count(*) FROM ai_responses),
        (SELECT count(DISTINCT submission_id) FROM incoming_responses),
        (SELECT count(*) FROM valid_responses),
        (SELECT count(*) FROM valid_responses)),
    ('evaluations',
        (SELECT count(*) FROM evaluations),
        (SELECT count(DISTINCT submission_id) FROM incoming_evaluations),
        (SELECT count(*) FROM valid_evaluations),
        (SELECT count(*) FROM new_evaluations))
) counts(table_name, rows_before, sent, valid, inserted)
