SELECT criteria_name, round(round(stddev_samp(score) * 100, 8)) / 100 AS score_stddev
FROM clean_evaluations JOIN evaluation_criteria USING (criteria_id)
GROUP BY ALL
