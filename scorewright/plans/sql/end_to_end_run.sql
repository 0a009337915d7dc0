-- New prompts and responses get the highest ids and have no ratings, so they change no rank.
WITH added AS (
    SELECT DISTINCT ON (response_id, evaluator_id, criteria_id) *
    FROM valid_evaluations
    SEMI JOIN loaded_responses USING (response_id)
    SEMI JOIN loaded_evaluators USING (evaluator_id)
    SEMI JOIN loaded_criteria USING (criteria_id)
    ANTI JOIN loaded_evaluations USING (response_id, evaluator_id, criteria_id)
    ORDER BY submission_id
)
SELECT category, model_name,
    round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score,
    count(*) AS num_evaluations,
    rank() OVER (
        PARTITION BY category
        ORDER BY sum(score * 10)::DOUBLE / (10 * count(score)) DESC NULLS FIRST
    ) AS rank_in_category
FROM (FROM loaded_evaluations UNION ALL BY NAME FROM added)
JOIN loaded_responses USING (response_id)
JOIN loaded_models USING (model_id)
JOIN normal_prompts USING (prompt_id)
WHERE prompt_id IN (SELECT min(prompt_id) FROM loaded_prompts GROUP BY prompt_text)
GROUP BY category, model_name
