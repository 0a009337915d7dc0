-- Intermediate tables that the other statements build on.
WITH duplicate_ids AS (
    SELECT prompt_id FROM prompts
    EXCEPT
    SELECT min(prompt_id) FROM prompts GROUP BY prompt_text
),
normal_prompts AS (
    SELECT * REPLACE (lower(trim(category, ' ')) AS category) FROM prompts
),
counted_responses AS (
    SELECT * REPLACE (
        coalesce(
            word_count, len(regexp_extract_all(trim(response_text, ' '), '[\t-\r ]+')) + 1
        )::INT AS word_count
    )
    FROM ai_responses
),
clean_prompts AS (
    SELECT * FROM normal_prompts ANTI JOIN duplicate_ids USING (prompt_id)
),
clean_responses AS (
    SELECT * REPLACE (trim(response_text, ' ') AS response_text)
    FROM counted_responses ANTI JOIN duplicate_ids USING (prompt_id)
),
clean_evaluations AS (
    SELECT *
    FROM evaluations
    ANTI JOIN (FROM ai_responses SEMI JOIN duplicate_ids USING (prompt_id)) USING (response_id)
),
-- Ratings after cleaning, with their response and model, and then with their prompt as well.
model_ratings AS (
    SELECT *
    FROM clean_evaluations JOIN clean_responses USING (response_id) JOIN llm_models USING (model_id)
),
category_ratings AS (
    SELECT * FROM model_ratings JOIN clean_prompts USING (prompt_id)
),
response_means AS (
    SELECT response_id, model_name, category,
        sum(score * 10)::DOUBLE / (10 * count(score)) AS mean,
        round(sum(score * 100)::DOUBLE / count(score)) / 100 AS avg_score,
        ['Needs Improvement', 'Average', 'Good', 'Excellent'][
            1 + coalesce((avg_score >= 5)::INT + (avg_score >= 7)::INT + (avg_score >= 9)::INT, 0)
        ] AS quality_tier
    FROM category_ratings
    GROUP BY response_id, model_name, category
),
-- Scores as stored, without the ratings that have none.
scores AS (
    SELECT * FROM evaluations WHERE score IS NOT NULL
),
model_scores AS (
    SELECT * FROM scores JOIN ai_responses USING (response_id) JOIN llm_models USING (model_id)
),
judge_pairs AS (
    SELECT evaluator_id, criteria_id, evaluated_at, score::DOUBLE AS x, y
    FROM scores
    JOIN evaluators USING (evaluator_id)
    JOIN (
        SELECT response_id, criteria_id, sum(score * 10)::DOUBLE / (10 * count(score)) AS y
        FROM scores JOIN evaluators USING (evaluator_id)
        WHERE evaluator_type IN ('human', 'expert')
        GROUP BY ALL
    ) USING (response_id, criteria_id)
    WHERE evaluator_type = 'llm_judge'
),
response_costs AS (
    SELECT response_id, sum(
        (input_tokens::DECIMAL(20, 0) * input_price + output_tokens::DECIMAL(20, 0) * output_price)
            * 0.000001
    ) AS cost
    FROM (
        SELECT response_id, input_price, output_price
        FROM ai_responses JOIN model_prices USING (model_id)
        WHERE valid_from <= generated_at::DATE
        QUALIFY row_number()
            OVER (PARTITION BY response_id ORDER BY valid_from DESC, price_id DESC) = 1
    )
    JOIN (SELECT DISTINCT * FROM response_usage) USING (response_id)
    GROUP BY ALL
    HAVING count(*) = least(count(input_tokens), count(output_tokens))
),
-- Submissions, once each, that a load into the stored tables accepts.
valid_evaluators AS (
    SELECT DISTINCT * REPLACE (left(evaluator_name, 100) AS evaluator_name)
    FROM incoming_evaluators sent
    WHERE length(rtrim(sent.evaluator_name, ' ')) <= 100
        AND coalesce(evaluator_type IN ('human', 'expert', 'llm_judge'), true)
),
valid_prompts AS (
    SELECT DISTINCT * REPLACE (left(category, 50) AS category)
    FROM incoming_prompts sent
    WHERE prompt_text IS NOT NULL
        AND length(rtrim(sent.category, ' ')) <= 50
        AND coalesce(difficulty_level IN ('easy', 'medium', 'hard'), true)
),
valid_responses AS (
    SELECT DISTINCT *
    FROM incoming_responses
    SEMI JOIN prompts USING (prompt_id)
    SEMI JOIN llm_models USING (model_id)
    WHERE response_text IS NOT NULL
),
valid_evaluations AS (
    SELECT DISTINCT submission_id, response_id, evaluator_id, criteria_id,
        round(sent.score, 1)::DECIMAL(3, 1) AS score, comments, evaluated_at
    FROM incoming_evaluations sent
    SEMI JOIN ai_responses USING (response_id)
    SEMI JOIN evaluators USING (evaluator_id)
    SEMI JOIN evaluation_criteria USING (criteria_id)
    WHERE coalesce(round(sent.score, 1) BETWEEN 1 AND 10, true)
),
new_evaluations AS (
    SELECT *
    FROM valid_evaluations ANTI JOIN evaluations USING (response_id, evaluator_id, criteria_id)
    QUALIFY submission_id
        = min(submission_id) OVER (PARTITION BY response_id, evaluator_id, criteria_id)
),
-- The rows that a load into an empty store accepts.
loaded_models AS (
    SELECT *
    FROM llm_models
    WHERE length(rtrim(model_name, ' ')) <= 100
        AND coalesce(length(rtrim(provider, ' ')) <= 100, true)
        AND coalesce(length(rtrim(version, ' ')) <= 50, true)
),
loaded_prompts AS (
    SELECT *
    FROM prompts
    WHERE length(rtrim(category, ' ')) <= 50
        AND coalesce(difficulty_level IN ('easy', 'medium', 'hard'), true)
),
loaded_responses AS (
    SELECT *
    FROM ai_responses
    SEMI JOIN loaded_prompts USING (prompt_id)
    SEMI JOIN loaded_models USING (model_id)
),
loaded_evaluators AS (
    SELECT *
    FROM evaluators
    WHERE length(rtrim(evaluator_name, ' ')) <= 100
        AND coalesce(length(rtrim(expertise_area, ' ')) <= 100, true)
        AND coalesce(evaluator_type IN ('human', 'expert', 'llm_judge'), true)
),
loaded_criteria AS (
    SELECT *
    FROM evaluation_criteria
    WHERE length(rtrim(criteria_name, ' ')) <= 50
    QUALIFY criteria_id = min(criteria_id) OVER (PARTITION BY criteria_name)
),
loaded_evaluations AS (
    SELECT *
    FROM evaluations
    SEMI JOIN loaded_responses USING (response_id)
    SEMI JOIN loaded_evaluators USING (evaluator_id)
    SEMI JOIN loaded_criteria USING (criteria_id)
    WHERE coalesce(score BETWEEN 1 AND 10, true)
    QUALIFY evaluation_id
        = min(evaluation_id) OVER (PARTITION BY response_id, evaluator_id, criteria_id)
)
