SELECT suite, random_state, sale_date, count(*) AS n_rows,
       sqrt(avg(coalesce(pow(1 - p / y, 2), 0))) AS error
FROM {{judged_predictions}}
GROUP BY suite, random_state, sale_date
