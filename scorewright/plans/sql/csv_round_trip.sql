SELECT * FROM ai_responses
