SELECT model_name, category, criteria_name,
    round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score,
    count(*) AS num_evaluations, count(DISTINCT response_id) AS num_responses
FROM category_ratings JOIN evaluation_criteria USING (criteria_id)
GROUP BY CUBE (model_name, category, criteria_name)
HAVING num_evaluations > 0
