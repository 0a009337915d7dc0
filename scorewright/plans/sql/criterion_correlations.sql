WITH opinions AS (
    SELECT response_id, evaluator_id, criteria_name, sum(score * 10)::DOUBLE / count(*) AS opinion
    FROM scores JOIN evaluation_criteria USING (criteria_id)
    GROUP BY ALL
)
SELECT a.criteria_name AS criterion_a, b.criteria_name AS criterion_b, count(*) AS num_pairs,
    CASE WHEN count(DISTINCT a.opinion) > 1 AND count(DISTINCT b.opinion) > 1
        THEN corr(a.opinion, b.opinion)
    END AS correlation
FROM opinions a JOIN opinions b USING (response_id, evaluator_id)
WHERE a.criteria_name < b.criteria_name
GROUP BY ALL
