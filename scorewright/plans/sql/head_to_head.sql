WITH played AS (
    SELECT prompt_id, model_name, sum(score * 10)::DOUBLE / (10 * count(score)) AS mean
    FROM model_scores
    GROUP BY ALL
)
SELECT a.model_name AS model_a, b.model_name AS model_b,
    count(*) FILTER (a.mean > b.mean) AS wins_a,
    count(*) FILTER (a.mean < b.mean) AS wins_b,
    count(*) FILTER (a.mean = b.mean) AS ties,
    avg(a.mean - b.mean) AS mean_gap
FROM played a JOIN played b ON a.prompt_id = b.prompt_id AND a.model_name < b.model_name
GROUP BY ALL
