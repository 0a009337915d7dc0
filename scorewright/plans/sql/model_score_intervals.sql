WITH deviations AS (
    SELECT category, model_name, prompt_id, mean_score, count(*) AS n, sum(score - mean_score) AS d
    FROM (
        SELECT *, avg(score) OVER (PARTITION BY category, model_name) AS mean_score
        FROM model_scores JOIN normal_prompts USING (prompt_id)
    )
    GROUP BY ALL
),
intervals AS (
    SELECT category, model_name, count(*) AS num_prompts, mean_score,
        sqrt(count(*) / (count(*) - 1) * sum(d * d)) / sum(n) AS std_error,
        mean_score - 1.96 * std_error AS ci_low,
        mean_score + 1.96 * std_error AS ci_high
    FROM deviations
    GROUP BY category, model_name, mean_score
    HAVING count(*) > 1
)
SELECT *, ci_high >= max(ci_low) OVER (PARTITION BY category) AS may_be_best FROM intervals
