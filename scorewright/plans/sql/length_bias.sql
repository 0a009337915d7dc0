SELECT evaluator_type, count(*) AS num_scores,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END
        AS rank_correlation
FROM (
    SELECT evaluator_type,
        (rank() OVER by_length + count(*) OVER by_length) / 2 AS x,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS y
    FROM scores JOIN evaluators USING (evaluator_id) JOIN ai_responses USING (response_id)
    WHERE word_count IS NOT NULL
    WINDOW by_length AS (PARTITION BY evaluator_type ORDER BY word_count),
        by_score AS (PARTITION BY evaluator_type ORDER BY score)
)
GROUP BY ALL
