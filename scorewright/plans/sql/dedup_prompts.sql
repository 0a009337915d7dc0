SELECT * FROM prompts ANTI JOIN duplicate_ids USING (prompt_id)
