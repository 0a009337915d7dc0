SELECT DISTINCT table_name, 'not_null' AS rule, column_name, submission_id AS row_id
FROM (
    SELECT 'incoming_evaluators' AS table_name, submission_id,
        evaluator_name IS NULL AS evaluator_name
    FROM incoming_evaluators
    UNION ALL BY NAME
    SELECT 'incoming_prompts' AS table_name, submission_id,
        prompt_text IS NULL AS prompt_text, category IS NULL AS category
    FROM incoming_prompts
    UNION ALL BY NAME
    SELECT 'incoming_responses' AS table_name, submission_id, prompt_id IS NULL AS prompt_id,
        model_id IS NULL AS model_id, response_text IS NULL AS response_text
    FROM incoming_responses
    UNION ALL BY NAME
    SELECT 'incoming_evaluations' AS table_name, submission_id, response_id IS NULL AS response_id,
        evaluator_id IS NULL AS evaluator_id, criteria_id IS NULL AS criteria_id
    FROM incoming_evaluations
) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, submission_id))))
WHERE missing
