SELECT * FROM evaluations
