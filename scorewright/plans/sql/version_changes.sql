WITH played AS (
    SELECT prompt_id, category, model_id, sum(score * 10)::DOUBLE / (10 * count(score)) AS mean
    FROM model_scores JOIN normal_prompts USING (prompt_id)
    GROUP BY ALL
),
versions AS (
    SELECT model_id,
        lag(model_id) OVER (PARTITION BY model_name ORDER BY release_date, model_id)
            AS previous_model_id
    FROM llm_models
    WHERE release_date IS NOT NULL
)
SELECT newer.model_id, previous_model_id, newer.category, count(*) AS num_prompts,
    count(*) FILTER (newer.mean > older.mean) AS num_better,
    count(*) FILTER (newer.mean < older.mean) AS num_worse,
    avg(newer.mean - older.mean) AS mean_change
FROM played newer
JOIN versions USING (model_id)
JOIN played older ON older.model_id = previous_model_id AND older.prompt_id = newer.prompt_id
GROUP BY ALL
