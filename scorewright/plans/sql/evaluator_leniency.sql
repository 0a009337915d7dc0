SELECT evaluator_id, month_start, count(*) AS num_scores, avg(gap) AS mean_gap,
    avg(abs(gap)) AS mean_abs_gap
FROM (
    SELECT own.evaluation_id, own.evaluator_id,
        date_trunc('month', own.evaluated_at)::DATE AS month_start,
        avg(own.score - other.score) AS gap
    FROM scores own JOIN scores other USING (response_id, criteria_id)
    WHERE own.evaluator_id <> other.evaluator_id
    GROUP BY ALL
)
GROUP BY ALL
