SELECT model_name, evaluated_at::DATE AS rating_date, count(*) AS num_scores,
    avg(score) AS mean_score,
    count(*) FILTER (received_at > evaluated_at + INTERVAL 24 HOURS) AS num_late
FROM (SELECT DISTINCT * FROM incoming_evaluations)
JOIN ai_responses USING (response_id)
JOIN llm_models USING (model_id)
WHERE evaluated_at IS NOT NULL AND score BETWEEN 1 AND 10
GROUP BY ALL
