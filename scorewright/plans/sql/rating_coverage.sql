SELECT model_name, criteria_name,
    count(response_id) FILTER (given IS NULL) AS unscored,
    count(response_id) FILTER (given = 1) AS scored_once,
    count(response_id) FILTER (given > 1) AS scored_more
FROM (
    SELECT model_name, response_id,
        unnest((SELECT list(DISTINCT criteria_name) FROM evaluation_criteria)) AS criteria_name
    FROM llm_models LEFT JOIN ai_responses USING (model_id)
)
LEFT JOIN (
    SELECT response_id, criteria_name, count(*) AS given
    FROM scores JOIN evaluation_criteria USING (criteria_id)
    GROUP BY ALL
) USING (response_id, criteria_name)
GROUP BY ALL
