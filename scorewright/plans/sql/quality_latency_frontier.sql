WITH versions AS (
    SELECT *
    FROM (
        SELECT model_id, model_name, sum(score * 10)::DOUBLE / (10 * count(score)) AS mean_score
        FROM model_scores
        GROUP BY ALL
    )
    JOIN (
        SELECT model_id, median(latency_ms::DOUBLE) AS median_latency_ms
        FROM ai_responses
        WHERE latency_ms IS NOT NULL
        GROUP BY ALL
    ) USING (model_id)
)
SELECT *, NOT EXISTS (
    FROM versions other
    WHERE other.mean_score >= own.mean_score
        AND other.median_latency_ms <= own.median_latency_ms
        AND (other.mean_score > own.mean_score OR other.median_latency_ms < own.median_latency_ms)
) AS on_frontier
FROM versions own
