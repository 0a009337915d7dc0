SELECT model_id, period_start, count(*) AS num_responses,
    count(*) - count(length(response_text) + word_count + latency_ms) AS num_incomplete,
    avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (
    SELECT *,
        time_bucket(INTERVAL 6 HOURS, generated_at)
            - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM (SELECT DISTINCT * FROM incoming_responses)
)
WHERE model_id IS NOT NULL AND generated_at IS NOT NULL
GROUP BY ALL
