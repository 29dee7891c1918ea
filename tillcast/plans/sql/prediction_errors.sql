SELECT suite, random_state, count(*) AS n_rows,
       sqrt(avg(coalesce(pow(1 - prediction / ln(1 + y), 2), 0))) AS error_log,
       sqrt(avg(coalesce(pow(1 - p / y, 2), 0))) AS error_sales,
       sqrt(avg(coalesce(pow(1 - 0.985 * p / y, 2), 0))) AS error_corrected
FROM {{judged_predictions}}
GROUP BY suite, random_state
