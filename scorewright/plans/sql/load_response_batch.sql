SELECT submission_id, status,
    CASE WHEN status = 'inserted' THEN
        (SELECT coalesce(max(response_id), 0) FROM ai_responses)
            + row_number() OVER (PARTITION BY status ORDER BY submission_id)
    END AS response_id,
    prompt_id, model_id, response_text, word_count, latency_ms, generated_at
FROM (
    SELECT DISTINCT *,
        CASE
            WHEN prompt_id IS NULL OR model_id IS NULL OR response_text IS NULL THEN 'null_field'
            WHEN prompt_id NOT IN (SELECT prompt_id FROM prompts) THEN 'unknown_prompt'
            WHEN model_id NOT IN (SELECT model_id FROM llm_models) THEN 'unknown_model'
            ELSE 'inserted'
        END AS status
    FROM incoming_responses
)
