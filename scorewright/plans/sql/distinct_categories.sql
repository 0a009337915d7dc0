SELECT 'raw' AS stage, category FROM prompts
UNION
SELECT 'cleaned', category FROM clean_prompts
