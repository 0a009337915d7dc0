SELECT category, model_name, round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score,
    rank() OVER (
        PARTITION BY category
        ORDER BY sum(score * 10)::DOUBLE / (10 * count(score)) DESC NULLS FIRST
    ) AS rank_in_category
FROM category_ratings
GROUP BY category, model_name
