SELECT (SELECT count(*) FROM prompts) AS total_prompts,
    (SELECT count(*) FROM ai_responses) AS total_responses,
    (SELECT count(*) FROM evaluators) AS total_evaluators,
    (SELECT count(*) FROM evaluations) AS total_evaluations
