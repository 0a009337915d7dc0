SELECT model_name, category, avg_score, quality_tier
FROM response_means
ORDER BY avg_score DESC NULLS FIRST, response_id
LIMIT 30
