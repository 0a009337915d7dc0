SELECT response_id, prompt_id, model_id
FROM clean_responses
WHERE length(response_text) + word_count + latency_ms IS NULL
