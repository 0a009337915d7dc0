WITH opinions AS (
    SELECT response_id, criteria_id, evaluator_id,
        sum(score * 10)::DOUBLE / (10 * count(*)) AS opinion,
        (opinion >= 5)::INT + (opinion >= 7)::INT + (opinion >= 9)::INT AS tier
    FROM scores
    GROUP BY response_id, criteria_id, evaluator_id
)
SELECT evaluator_a, evaluator_b, num_items, mean_abs_gap,
    (observed - chance) / nullif(1 - chance, 0) AS kappa
FROM (
    SELECT a.evaluator_id AS evaluator_a, b.evaluator_id AS evaluator_b, count(*) AS num_items,
        avg(abs(a.opinion - b.opinion)) AS mean_abs_gap,
        avg((a.tier = b.tier)::INT) AS observed,
        avg((a.tier = 0)::INT) * avg((b.tier = 0)::INT)
            + avg((a.tier = 1)::INT) * avg((b.tier = 1)::INT)
            + avg((a.tier = 2)::INT) * avg((b.tier = 2)::INT)
            + avg((a.tier = 3)::INT) * avg((b.tier = 3)::INT) AS chance
    FROM opinions a JOIN opinions b USING (response_id, criteria_id)
    WHERE a.evaluator_id < b.evaluator_id
    GROUP BY ALL
)
