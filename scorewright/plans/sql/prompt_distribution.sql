SELECT category, difficulty_level, count(*) AS num_prompts FROM prompts GROUP BY ALL
