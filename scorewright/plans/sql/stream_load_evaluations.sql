SELECT * FROM new_evaluations
