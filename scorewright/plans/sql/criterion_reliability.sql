SELECT criteria_name, count(DISTINCT response_id) AS num_responses, count(*) AS num_scores,
    CASE WHEN count(DISTINCT score) > 1 THEN 1 - avg(own_variance) / var_samp(score) END AS alpha
FROM (
    SELECT *, var_samp(score) OVER (PARTITION BY criteria_name, response_id) AS own_variance
    FROM scores JOIN evaluation_criteria USING (criteria_id)
    QUALIFY count(*) OVER (PARTITION BY criteria_name, response_id) > 1
)
GROUP BY ALL
