SELECT response_id, model_id, generated_at + INTERVAL 168 HOURS AS due_at,
    min(evaluated_at) AS first_evaluated_at
FROM ai_responses LEFT JOIN evaluations USING (response_id)
GROUP BY response_id, model_id, generated_at
HAVING due_at < (SELECT max(evaluated_at) FROM evaluations)
    AND (first_evaluated_at IS NULL OR first_evaluated_at > due_at)
