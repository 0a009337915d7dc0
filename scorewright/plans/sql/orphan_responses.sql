SELECT response_id FROM clean_responses ANTI JOIN clean_prompts USING (prompt_id)
