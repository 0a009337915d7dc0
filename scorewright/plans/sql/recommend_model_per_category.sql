WITH contenders AS (
    SELECT category, model_name, sum(score * 10)::DOUBLE / (10 * count(score)) AS mean_score
    FROM category_ratings
    GROUP BY category, model_name
    QUALIFY round(max(mean_score) OVER (PARTITION BY category) - mean_score, 13) <= 0.1
)
SELECT DISTINCT ON (category) *, count(*) OVER (PARTITION BY category) AS num_contenders
FROM contenders
JOIN (
    SELECT category, model_name, sum(latency_ms) / count(latency_ms) AS mean_latency_ms
    FROM clean_responses JOIN llm_models USING (model_id) JOIN clean_prompts USING (prompt_id)
    GROUP BY ALL
) USING (category, model_name)
ORDER BY mean_latency_ms NULLS LAST, mean_score DESC, model_name
