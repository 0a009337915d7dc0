SELECT * REPLACE (trim(response_text, ' ') AS response_text) FROM ai_responses
