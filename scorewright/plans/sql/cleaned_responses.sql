SELECT * FROM clean_responses
