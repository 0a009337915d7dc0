SELECT model_name, count(*) AS num_scores, avg(score) AS mean_score,
    avg((score - centre) / spread) AS mean_z
FROM model_scores
JOIN (
    SELECT evaluator_id, avg(score) AS centre, stddev_samp(score) AS spread
    FROM scores
    GROUP BY ALL
    HAVING count(DISTINCT score) > 1
) USING (evaluator_id)
GROUP BY ALL
