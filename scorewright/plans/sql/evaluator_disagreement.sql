SELECT response_id, model_name,
    round(round(stddev_samp(score) * 100, 8)) / 100 AS score_disagreement,
    count(DISTINCT evaluator_id) AS num_evaluators
FROM model_ratings
GROUP BY ALL
HAVING num_evaluators > 1
ORDER BY score_disagreement DESC NULLS LAST, response_id
LIMIT 20
