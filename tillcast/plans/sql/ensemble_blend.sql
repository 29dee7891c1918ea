SELECT suite, row_id, count(*)::INT AS n_members, sum(weight * prediction) / sum(weight) AS blend,
       trunc(exp(blend) - 1)::BIGINT AS sales
FROM (SELECT DISTINCT * FROM run_predictions WHERE prediction BETWEEN -40 AND 40)
JOIN {{top_models}} USING (suite, random_state)
WHERE weight IS NOT NULL
GROUP BY suite, row_id
