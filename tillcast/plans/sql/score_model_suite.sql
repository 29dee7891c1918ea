WITH losses AS (
    SELECT suite, random_state, board, coalesce(pow(1 - trunc(p) / y, 2), 0) AS loss
    FROM {{judged_predictions}} JOIN holdout_rows USING (row_id)
)
SELECT suite, random_state,
       count(*) FILTER (board = 'public') AS n_public,
       count(*) FILTER (board = 'private') AS n_private,
       sqrt(avg(loss ORDER BY loss) FILTER (board = 'public')) AS public_score,
       sqrt(avg(loss ORDER BY loss) FILTER (board = 'private')) AS private_score
FROM (SELECT DISTINCT suite, random_state FROM model_runs)
LEFT JOIN losses USING (suite, random_state)
GROUP BY suite, random_state
