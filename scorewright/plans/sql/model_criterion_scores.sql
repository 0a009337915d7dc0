SELECT model_name, criteria_name, round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score
FROM model_ratings JOIN evaluation_criteria USING (criteria_id)
GROUP BY ALL
