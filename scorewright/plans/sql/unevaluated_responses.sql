SELECT response_id, model_id, prompt_id
FROM clean_responses ANTI JOIN clean_evaluations USING (response_id)
