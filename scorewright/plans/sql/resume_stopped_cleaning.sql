SELECT category,
    count(DISTINCT prompt_id) AS num_prompts,
    count(response_id) AS num_responses,
    coalesce(sum(word_count), 0)::BIGINT AS total_words,
    coalesce(sum(ratings), 0)::BIGINT AS num_evaluations
FROM clean_prompts
LEFT JOIN clean_responses USING (prompt_id)
LEFT JOIN (SELECT response_id, count(*) AS ratings FROM clean_evaluations GROUP BY ALL)
    USING (response_id)
GROUP BY ALL
