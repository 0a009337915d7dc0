SELECT DISTINCT table_name, 'allowed_values' AS rule, column_name, row_id, bad_value
FROM (
    SELECT 'prompts', 'difficulty_level', prompt_id, difficulty_level FROM prompts
    UNION ALL
    SELECT 'incoming_prompts', 'difficulty_level', submission_id, difficulty_level
    FROM incoming_prompts
    UNION ALL
    SELECT 'evaluators', 'evaluator_type', evaluator_id, evaluator_type FROM evaluators
    UNION ALL
    SELECT 'incoming_evaluators', 'evaluator_type', submission_id, evaluator_type
    FROM incoming_evaluators
) cells(table_name, column_name, row_id, bad_value)
WHERE CASE column_name
    WHEN 'difficulty_level' THEN bad_value NOT IN ('easy', 'medium', 'hard')
    ELSE bad_value NOT IN ('human', 'expert', 'llm_judge')
END
