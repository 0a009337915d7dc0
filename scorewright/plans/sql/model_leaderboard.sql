SELECT model_name, round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score,
    count(*) AS num_evaluations
FROM model_ratings
GROUP BY ALL
