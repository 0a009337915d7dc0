SELECT category, model_name, response_id, avg_score,
    rank() OVER (PARTITION BY category ORDER BY mean DESC NULLS FIRST) AS rank_in_category
FROM response_means
