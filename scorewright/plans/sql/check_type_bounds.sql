SELECT table_name, 'max_length' AS rule, column_name, row_id
FROM (
    SELECT 'llm_models' AS table_name, model_id AS row_id, * FROM llm_models
    UNION ALL BY NAME
    SELECT 'prompts' AS table_name, prompt_id AS row_id, * FROM prompts
    UNION ALL BY NAME
    SELECT 'evaluators' AS table_name, evaluator_id AS row_id, * FROM evaluators
    UNION ALL BY NAME
    SELECT 'evaluation_criteria' AS table_name, criteria_id AS row_id, * FROM evaluation_criteria
    UNION ALL BY NAME
    SELECT 'incoming_evaluators' AS table_name, submission_id AS row_id, * FROM incoming_evaluators
    UNION ALL BY NAME
    SELECT 'incoming_prompts' AS table_name, submission_id AS row_id, * FROM incoming_prompts
) UNPIVOT (text FOR column_name IN (
    model_name, provider, evaluator_name, expertise_area,
    version, category, criteria_name, difficulty_level, evaluator_type
))
WHERE length(rtrim(text, ' ')) > CASE
    WHEN column_name IN ('difficulty_level', 'evaluator_type') THEN 20
    WHEN column_name IN ('version', 'category', 'criteria_name') THEN 50
    ELSE 100
END
UNION
SELECT 'incoming_evaluations', 'numeric_overflow', 'score', submission_id
FROM incoming_evaluations
WHERE abs(round(score, 1)) >= 100
