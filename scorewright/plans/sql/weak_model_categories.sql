SELECT model_name, category, round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score,
    count(*) AS num_scores
FROM category_ratings
GROUP BY ALL
HAVING sum(score - 6) < 0
