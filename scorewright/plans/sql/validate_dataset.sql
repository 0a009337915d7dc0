SELECT check_name, response_id AS row_id, response_id, prompt_id, model_id, NULL AS score
FROM (
    SELECT 'incomplete_response' AS check_name, *
    FROM clean_responses
    WHERE length(response_text) + word_count + latency_ms IS NULL
    UNION ALL
    SELECT 'unevaluated_response', *
    FROM clean_responses ANTI JOIN clean_evaluations USING (response_id)
    UNION ALL
    SELECT 'orphan_response', * FROM clean_responses ANTI JOIN clean_prompts USING (prompt_id)
)
UNION ALL
SELECT 'score_out_of_range', evaluation_id, response_id, NULL, NULL, score
FROM clean_evaluations
WHERE score NOT BETWEEN 1 AND 10
