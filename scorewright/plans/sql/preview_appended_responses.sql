SELECT * FROM ai_responses
UNION ALL BY NAME
SELECT * EXCLUDE (submission_id) FROM valid_responses
