SELECT response_id, model_id, word_count,
    len(regexp_extract_all(trim(response_text, ' '), '[\t-\r ]+'))::INT + 1 AS counted_words
FROM ai_responses
WHERE word_count <> counted_words
