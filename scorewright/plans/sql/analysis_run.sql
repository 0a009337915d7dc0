WITH totals AS (
    SELECT response_id, sum(score) AS total, count(score) AS scored,
        count(DISTINCT evaluator_id) AS raters
    FROM model_ratings
    GROUP BY ALL
),
summary AS (
    SELECT DISTINCT model_name, category, criteria_name
    FROM category_ratings JOIN evaluation_criteria USING (criteria_id)
)
SELECT *
FROM (VALUES
    (1, 'table_preview',
        (SELECT least(count(*), 10) FROM llm_models)
            + (SELECT least(count(*), 10) FROM prompts)
            + (SELECT least(count(*), 10) FROM ai_responses)
            + (SELECT least(count(*), 10) FROM evaluators)
            + (SELECT least(count(*), 10) FROM evaluation_criteria)
            + (SELECT least(count(*), 10) FROM evaluations)),
    (1, 'table_totals', 1),
    (1, 'prompt_distribution', (SELECT count(DISTINCT [category, difficulty_level]) FROM prompts)),
    (1, 'responses_per_model', (SELECT count(DISTINCT model_name) FROM llm_models)),
    (2, 'duplicate_prompts',
        (SELECT count(DISTINCT prompt_text) FROM prompts JOIN duplicate_ids USING (prompt_id))),
    (2, 'distinct_categories',
        (SELECT count(DISTINCT category) FROM prompts)
            + (SELECT count(DISTINCT category) FROM clean_prompts)),
    (3, 'validate_dataset',
        (SELECT count(*) FROM clean_responses WHERE latency_ms IS NULL)
            + (SELECT count(*) FROM clean_evaluations WHERE score NOT BETWEEN 1 AND 10)
            + (SELECT count(*) FROM clean_responses ANTI JOIN evaluations USING (response_id))
            + (SELECT count(*) FROM clean_responses ANTI JOIN prompts USING (prompt_id))),
    (4, 'response_details', (
        SELECT least(count(*), 10)
        FROM clean_responses JOIN llm_models USING (model_id) JOIN prompts USING (prompt_id))),
    (5, 'model_leaderboard', (SELECT count(DISTINCT model_name) FROM model_ratings)),
    (5, 'weak_model_categories', (
        SELECT count(*)
        FROM (
            SELECT 1 FROM category_ratings GROUP BY model_name, category HAVING sum(score - 6) < 0
        ))),
    (6, 'above_average_responses', (
        SELECT least(count(*), 20)
        FROM totals
        WHERE total * (SELECT count(score) FROM clean_evaluations)
            > scored * (SELECT sum(score) FROM clean_evaluations))),
    (7, 'response_quality_tiers', (SELECT least(count(*), 30) FROM response_means)),
    (8, 'model_rank_in_category',
        (SELECT count(DISTINCT [category, model_name]) FROM response_means)),
    (8, 'running_model_average',
        (SELECT count(*) FROM (SELECT DISTINCT model_name, generated_at::DATE FROM model_ratings))),
    (9, 'evaluator_disagreement', (SELECT least(count(*), 20) FROM totals WHERE raters > 1)),
    (10, 'model_performance_summary', (SELECT count(*) FROM summary)),
    (10, 'summary_page', (SELECT least(count(*), 20) FROM summary))
) reports(section, report, row_count)
