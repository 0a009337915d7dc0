SELECT response_id, model_name, round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score
FROM model_ratings
GROUP BY response_id, model_name
HAVING sum(score) * (SELECT count(score) FROM clean_evaluations)
    > count(score) * (SELECT sum(score) FROM clean_evaluations)
ORDER BY avg_score DESC, response_id
LIMIT 20
