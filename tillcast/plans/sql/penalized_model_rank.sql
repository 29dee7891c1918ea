SELECT suite,
       (row_number() OVER (PARTITION BY suite ORDER BY summary NULLS LAST, random_state))::INT
           AS place,
       random_state, score, train_score, summary
FROM (
    SELECT DISTINCT suite, random_state, score, train_score,
           CASE WHEN NOT isnan(score) AND NOT isnan(train_score)
                THEN greatest(score, train_score) END AS summary
    FROM model_runs
)
QUALIFY place <= 4
