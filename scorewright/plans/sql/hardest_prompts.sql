SELECT category, row_number() OVER (PARTITION BY category ORDER BY mean, prompt_id) AS place,
    prompt_id, difficulty_level, num_models, avg_score
FROM (
    SELECT category, prompt_id, difficulty_level, count(DISTINCT model_id) AS num_models,
        sum(score * 10)::DOUBLE / (10 * count(score)) AS mean,
        round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score
    FROM scores JOIN ai_responses USING (response_id) JOIN clean_prompts USING (prompt_id)
    GROUP BY ALL
)
WHERE num_models > 1
QUALIFY place <= 20
