WITH candidates AS (
    SELECT DISTINCT ON (response_id, evaluator_id, criteria_id) *
    FROM valid_evaluations
    WHERE evaluated_at IS NOT NULL
    ORDER BY evaluated_at DESC, submission_id
),
merged AS (
    SELECT response_id, evaluator_id, criteria_id, evaluation_id, submission_id,
        CASE
            WHEN evaluation_id IS NULL THEN 'inserted'
            WHEN sent.evaluated_at > coalesce(held.evaluated_at, '-infinity') THEN 'updated'
            ELSE 'kept'
        END AS action,
        if(action = 'kept', held.score, sent.score) AS score,
        if(action = 'kept', held.comments, sent.comments) AS comments,
        if(action = 'kept', held.evaluated_at, sent.evaluated_at) AS evaluated_at
    FROM evaluations held FULL JOIN candidates sent USING (response_id, evaluator_id, criteria_id)
)
SELECT
    coalesce(
        evaluation_id,
        coalesce(max(evaluation_id) OVER (), 0)
            + row_number() OVER (PARTITION BY action ORDER BY submission_id)
    ) AS evaluation_id,
    response_id, evaluator_id, criteria_id, score, comments, evaluated_at, action
FROM merged
