SELECT * FROM normal_prompts
