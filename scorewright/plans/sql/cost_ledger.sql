SELECT model_id, date_trunc('month', generated_at)::DATE AS month_start,
    count(*) AS num_responses, count(*) - count(cost) AS num_unpriced,
    coalesce(sum(cost), 0)::DECIMAL(38, 10) AS total_cost,
    coalesce(sum(cost) FILTER (prompt_id IN (FROM duplicate_ids)), 0)::DECIMAL(38, 10)
        AS duplicate_cost,
    coalesce(
        sum(cost) FILTER (response_id NOT IN (SELECT response_id FROM evaluations)), 0
    )::DECIMAL(38, 10) AS unevaluated_cost
FROM ai_responses LEFT JOIN response_costs USING (response_id)
GROUP BY 1, 2
