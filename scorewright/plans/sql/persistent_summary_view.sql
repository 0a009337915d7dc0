SELECT stage, model_name, category, criteria_name,
    round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score, count(*) AS num_evaluations
FROM (
    SELECT unnest(['published', 'after_load']) AS stage, * FROM evaluations
    UNION ALL BY NAME
    SELECT 'after_load' AS stage, * FROM new_evaluations
)
JOIN ai_responses USING (response_id)
JOIN llm_models USING (model_id)
JOIN clean_prompts USING (prompt_id)
JOIN evaluation_criteria USING (criteria_id)
GROUP BY ALL
