SELECT model_name, count(response_id) AS num_responses
FROM llm_models LEFT JOIN ai_responses USING (model_id)
GROUP BY ALL
