SELECT prompt_id, model_id, count(*) AS num_responses, count(DISTINCT response_text) AS num_texts,
    min(response_id) AS first_response_id
FROM ai_responses
GROUP BY ALL
HAVING num_responses > 1
