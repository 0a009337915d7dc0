SELECT model_name, category, quality_tier, count(*) AS num_responses,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, category) AS share
FROM response_means
GROUP BY model_name, category, quality_tier
