SELECT model_name, category, response_text
FROM clean_responses JOIN llm_models USING (model_id) JOIN clean_prompts USING (prompt_id)
ORDER BY response_id
LIMIT 10
