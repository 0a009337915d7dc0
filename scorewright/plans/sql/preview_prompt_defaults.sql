SELECT *, TIMESTAMP '2026-02-01' AS created_at FROM valid_prompts
