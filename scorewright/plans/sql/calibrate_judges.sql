WITH lines AS (
    SELECT evaluator_id, count(*) AS num_train, covar_pop(x, y) / var_pop(x) AS slope,
        avg(y) - slope * avg(x) AS intercept
    FROM judge_pairs
    WHERE evaluated_at < '2025-11-01'
    GROUP BY evaluator_id
    HAVING count(DISTINCT x) > 1
)
SELECT evaluator_id, num_train, count(x) AS num_test, slope, intercept,
    sqrt(avg((x - y) ** 2)) AS rmse_before,
    sqrt(avg((least(greatest(intercept + slope * x, 1), 10) - y) ** 2)) AS rmse_after
FROM lines LEFT JOIN (FROM judge_pairs WHERE evaluated_at >= '2025-11-01') USING (evaluator_id)
GROUP BY evaluator_id, num_train, slope, intercept
