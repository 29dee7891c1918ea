SELECT column_name, count(*) AS n_stores, sum(n)::BIGINT AS n_outliers,
       (sum(sum(n)) OVER ())::BIGINT AS total_outliers
FROM {{outlier_census}} AS census(store, column_name, n)
GROUP BY column_name
