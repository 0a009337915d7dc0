SELECT * FROM clean_evaluations WHERE score NOT BETWEEN 1 AND 10
