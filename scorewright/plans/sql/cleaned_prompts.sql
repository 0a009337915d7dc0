SELECT * FROM clean_prompts
