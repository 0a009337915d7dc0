SELECT model_name, response_date, daily_avg_score,
    round(round(
        100 * avg(mean) OVER (PARTITION BY model_name ORDER BY response_date NULLS LAST), 9
    )) / 100 AS running_avg_score
FROM (
    SELECT model_name, generated_at::DATE AS response_date, avg(score) AS mean,
        round(sum(score * 100)::DOUBLE / count(score)) / 100 AS daily_avg_score
    FROM model_ratings
    GROUP BY ALL
)
