WITH daily AS (
    SELECT model_id, generated_at::DATE AS response_date, count(*) AS n, sum(score) AS total
    FROM scores JOIN ai_responses USING (response_id)
    GROUP BY ALL
)
SELECT own.model_id, own.response_date, own.n AS num_scores, own.total::DOUBLE / own.n AS day_mean,
    sum(earlier.total)::DOUBLE / sum(earlier.n) AS baseline_mean
FROM daily own
JOIN daily earlier ON earlier.model_id = own.model_id
    AND own.response_date - earlier.response_date BETWEEN 1 AND 28
GROUP BY own.model_id, own.response_date, own.n, own.total
HAVING own.n >= 20 AND sum(earlier.n) >= 20
    AND (own.total + own.n) * sum(earlier.n)::BIGINT <= sum(earlier.total) * own.n
