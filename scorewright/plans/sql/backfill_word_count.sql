SELECT * FROM counted_responses
