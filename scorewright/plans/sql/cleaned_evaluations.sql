SELECT * FROM clean_evaluations
