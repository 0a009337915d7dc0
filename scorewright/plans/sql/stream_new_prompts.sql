SELECT DISTINCT ON (prompt_text) * REPLACE (lower(trim(category, ' ')) AS category)
FROM valid_prompts ANTI JOIN prompts USING (prompt_text)
ORDER BY submission_id
