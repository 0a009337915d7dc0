WITH models AS (
    SELECT *, coalesce(release_date >= '2025-06-01', false) AS is_new FROM loaded_models
), criteria AS (
    SELECT criteria_id, criteria_id NOT IN (
        SELECT criteria_id FROM evaluations WHERE evaluated_at < '2025-06-01'
    ) AS is_late
    FROM evaluation_criteria
    WHERE length(rtrim(criteria_name, ' ')) <= 50
    QUALIFY row_number() OVER (PARTITION BY criteria_name ORDER BY is_late, criteria_id) = 1
), ratings AS (
    SELECT *
    FROM evaluations
    SEMI JOIN loaded_evaluators USING (evaluator_id)
    JOIN criteria USING (criteria_id)
    WHERE coalesce(score BETWEEN 1 AND 10, true)
    QUALIFY evaluation_id
        = min(evaluation_id) OVER (PARTITION BY response_id, evaluator_id, criteria_id)
)
SELECT model_id, model_name, is_new,
    count(DISTINCT response_id) FILTER (is_new) AS responses_added,
    count(evaluation_id) FILTER (is_new OR is_late) AS evaluations_added,
    count(evaluation_id) AS num_evaluations,
    round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score
FROM models LEFT JOIN loaded_responses USING (model_id) LEFT JOIN ratings USING (response_id)
GROUP BY 1, 2, 3
