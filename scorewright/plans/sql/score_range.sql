SELECT model_name, min(score) AS min_score, max(score) AS max_score FROM model_ratings GROUP BY ALL
