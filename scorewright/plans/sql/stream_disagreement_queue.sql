SELECT response_id, round(round(stddev_samp(score) * 100, 8)) / 100 AS score_disagreement,
    count(DISTINCT evaluator_id) AS num_evaluators
FROM evaluations
GROUP BY ALL
HAVING num_evaluators > 1 AND score_disagreement >= 2
