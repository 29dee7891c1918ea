SELECT suite, random_state, store, count(*) AS n_rows,
       sqrt(avg(coalesce(pow(1 - p / y, 2), 0))) AS error, avg(p / y - 1) AS bias
FROM {{judged_predictions}}
GROUP BY suite, random_state, store
