SELECT * FROM evaluators
UNION ALL
SELECT (SELECT coalesce(max(evaluator_id), 0) FROM evaluators)
        + row_number() OVER (ORDER BY submission_id),
    evaluator_name, evaluator_type, NULL
FROM valid_evaluators
