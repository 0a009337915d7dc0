SELECT * FROM evaluations
UNION ALL BY NAME
SELECT * EXCLUDE (submission_id) FROM new_evaluations
