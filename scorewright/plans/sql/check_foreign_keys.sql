SELECT DISTINCT table_name, 'foreign_key' AS rule, column_name, row_id, missing_id
FROM (
    SELECT 'ai_responses' AS table_name, response_id AS row_id, prompt_id, model_id
    FROM ai_responses
    UNION ALL BY NAME
    SELECT 'incoming_responses' AS table_name, submission_id AS row_id, prompt_id, model_id
    FROM incoming_responses
    UNION ALL BY NAME
    SELECT 'evaluations' AS table_name, evaluation_id AS row_id,
        response_id, evaluator_id, criteria_id
    FROM evaluations
    UNION ALL BY NAME
    SELECT 'incoming_evaluations' AS table_name, submission_id AS row_id,
        response_id, evaluator_id, criteria_id
    FROM incoming_evaluations
) UNPIVOT (
    missing_id FOR column_name IN (prompt_id, model_id, response_id, evaluator_id, criteria_id)
)
ANTI JOIN (
    SELECT 'prompt_id', prompt_id FROM prompts
    UNION ALL SELECT 'model_id', model_id FROM llm_models
    UNION ALL SELECT 'response_id', response_id FROM ai_responses
    UNION ALL SELECT 'evaluator_id', evaluator_id FROM evaluators
    UNION ALL SELECT 'criteria_id', criteria_id FROM evaluation_criteria
) parents(column_name, missing_id) USING (column_name, missing_id)
