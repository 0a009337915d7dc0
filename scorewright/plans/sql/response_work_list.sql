SELECT prompt_id, model_id, model_name
FROM (SELECT unnest((SELECT list(prompt_id) FROM prompts)) AS prompt_id, * FROM llm_models)
ANTI JOIN ai_responses USING (prompt_id, model_id)
