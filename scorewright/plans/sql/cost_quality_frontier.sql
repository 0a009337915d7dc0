WITH versions AS (
    SELECT category, model_id, model_name, count(*) AS n, sum(cost) AS spent,
        sum(points) AS points, sum(scored) AS scored
    FROM ai_responses
    JOIN response_costs USING (response_id)
    JOIN (
        SELECT response_id, sum(score * 10)::HUGEINT AS points, count(*) AS scored
        FROM scores
        GROUP BY ALL
    ) USING (response_id)
    JOIN normal_prompts USING (prompt_id)
    JOIN llm_models USING (model_id)
    GROUP BY ALL
)
SELECT category, model_id, model_name, n AS num_responses,
    points::DOUBLE / (10 * scored) AS mean_score, spent::DOUBLE / n AS mean_cost,
    NOT EXISTS (
        FROM versions other
        WHERE other.category = own.category
            AND other.points * own.scored >= own.points * other.scored
            AND other.spent * own.n <= own.spent * other.n
            AND (other.points * own.scored > own.points * other.scored
                OR other.spent * own.n < own.spent * other.n)
    ) AS on_frontier
FROM versions own
