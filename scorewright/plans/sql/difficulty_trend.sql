WITH months AS (
    SELECT model_name, date_trunc('month', generated_at)::DATE AS month_start, difficulty_level,
        count(*) AS num_scores, avg(score) AS mean_score
    FROM model_scores JOIN prompts USING (prompt_id)
    WHERE generated_at IS NOT NULL AND difficulty_level IN ('easy', 'medium', 'hard')
    GROUP BY ALL
)
SELECT own.*, own.mean_score - easy.mean_score AS gap_to_easy,
    own.mean_score - earlier.mean_score AS change_from_last_month
FROM months own
LEFT JOIN months easy ON easy.model_name = own.model_name
    AND easy.month_start = own.month_start AND easy.difficulty_level = 'easy'
LEFT JOIN months earlier ON earlier.model_name = own.model_name
    AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
    AND earlier.difficulty_level = own.difficulty_level
