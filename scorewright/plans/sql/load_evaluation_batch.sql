SELECT *, NULL::BIGINT AS submission_id FROM evaluations
UNION ALL BY NAME
SELECT *,
    (SELECT coalesce(max(evaluation_id), 0) FROM evaluations)
        + row_number() OVER (ORDER BY submission_id) AS evaluation_id
FROM new_evaluations
