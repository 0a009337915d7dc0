SELECT model_name,
    count(DISTINCT response_id) FILTER (prompt_id IN (FROM duplicate_ids)) AS responses_dropped,
    count(evaluation_id) FILTER (prompt_id IN (FROM duplicate_ids)) AS evaluations_dropped,
    round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_before,
    any_value(avg_after) AS avg_after
FROM ai_responses
JOIN llm_models USING (model_id)
LEFT JOIN evaluations USING (response_id)
LEFT JOIN (
    SELECT model_name, round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_after
    FROM model_ratings
    GROUP BY ALL
) USING (model_name)
GROUP BY model_name
