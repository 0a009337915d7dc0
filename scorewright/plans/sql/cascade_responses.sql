SELECT * FROM ai_responses ANTI JOIN duplicate_ids USING (prompt_id)
