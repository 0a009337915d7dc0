SELECT *
FROM (
    SELECT 'ai_responses', response_id, 'prompts', generated_at, created_at
    FROM ai_responses JOIN prompts USING (prompt_id)
    UNION ALL
    SELECT 'ai_responses', response_id, 'llm_models', generated_at, release_date
    FROM ai_responses JOIN llm_models USING (model_id)
    UNION ALL
    SELECT 'evaluations', evaluation_id, 'ai_responses', evaluated_at, generated_at
    FROM evaluations JOIN ai_responses USING (response_id)
) times(table_name, row_id, parent_table, dated, earliest_possible)
WHERE dated < earliest_possible
