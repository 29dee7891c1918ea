WITH ranked AS {{ranked_runs}}, sizes AS (
    SELECT suite, place AS n_top FROM ranked WHERE place <= 20
), losses AS (
    SELECT suite, n_top, board,
           trunc(exp(sum(weight * prediction) / sum(weight)) - 1) AS blended,
           coalesce(pow(1 - blended / y, 2), 0) AS loss
    FROM {{judged_predictions}}
    JOIN holdout_rows USING (row_id)
    JOIN ranked USING (suite, random_state)
    JOIN sizes USING (suite)
    WHERE place <= n_top AND weight IS NOT NULL
    GROUP BY suite, n_top, board, row_id, y
)
SELECT suite, n_top, suite || '-ensemble-top-' || n_top AS label,
       count(*) FILTER (board = 'public') AS n_public,
       count(*) FILTER (board = 'private') AS n_private,
       sqrt(avg(loss) FILTER (board = 'public')) AS public_score,
       sqrt(avg(loss) FILTER (board = 'private')) AS private_score
FROM sizes LEFT JOIN losses USING (suite, n_top)
GROUP BY suite, n_top
