SELECT evaluator_id, criteria_name, count(*) AS num_pairs, avg(x - y) AS mean_gap,
    avg(abs(x - y)) AS mean_abs_gap,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM judge_pairs JOIN evaluation_criteria USING (criteria_id)
GROUP BY ALL
