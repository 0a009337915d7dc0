SELECT table_name, 'primary_key' AS rule, 'submission_id' AS column_name, row_id,
    count(*) AS num_rows
FROM (
    SELECT 'incoming_evaluators', submission_id FROM incoming_evaluators
    UNION ALL SELECT 'incoming_prompts', submission_id FROM incoming_prompts
    UNION ALL SELECT 'incoming_responses', submission_id FROM incoming_responses
    UNION ALL SELECT 'incoming_evaluations', submission_id FROM incoming_evaluations
) ids(table_name, row_id)
GROUP BY table_name, row_id
HAVING num_rows > 1
UNION ALL
SELECT table_name, 'unique', 'response_id,evaluator_id,criteria_id', row_id,
    count(*) OVER (PARTITION BY response_id, evaluator_id, criteria_id) AS num_rows
FROM (
    SELECT 'evaluations', evaluation_id, response_id, evaluator_id, criteria_id FROM evaluations
    UNION
    SELECT 'incoming_evaluations', submission_id, response_id, evaluator_id, criteria_id
    FROM incoming_evaluations
) triples(table_name, row_id, response_id, evaluator_id, criteria_id)
WHERE response_id IS NOT NULL AND evaluator_id IS NOT NULL AND criteria_id IS NOT NULL
QUALIFY num_rows > 1
