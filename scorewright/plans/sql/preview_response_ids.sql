SELECT (SELECT coalesce(max(response_id), 0) FROM ai_responses)
        + row_number() OVER (ORDER BY submission_id) AS response_id,
    submission_id
FROM valid_responses
