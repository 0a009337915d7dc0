WITH placed AS (
    SELECT criteria_name, response_id, evaluator_id, score,
        avg(score) OVER response AS response_mean, count(*) OVER response AS r,
        avg(score) OVER evaluator AS evaluator_mean, count(*) OVER evaluator AS v
    FROM scores JOIN evaluation_criteria USING (criteria_id)
    WINDOW response AS (PARTITION BY criteria_name, response_id),
        evaluator AS (PARTITION BY criteria_name, evaluator_id)
),
equations AS (
    SELECT criteria_name, count(*) AS n,
        sum((score - response_mean) ** 2) / nullif(n - count(DISTINCT response_id), 0) AS b_plus_e,
        sum((score - evaluator_mean) ** 2)
            / nullif(n - count(DISTINCT evaluator_id), 0) AS a_plus_e,
        n * n - sum(r) AS a_factor,
        n * n - sum(v) AS b_factor,
        (n * n * var_pop(score) - a_plus_e * a_factor - b_plus_e * b_factor)
            / nullif(n * n - n - a_factor - b_factor, 0) AS e
    FROM placed
    GROUP BY criteria_name
)
SELECT criteria_name, n AS num_scores, a_plus_e - e AS response_variance,
    b_plus_e - e AS evaluator_variance, e AS residual_variance
FROM equations
