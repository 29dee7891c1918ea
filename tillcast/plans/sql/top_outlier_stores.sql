SELECT (row_number() OVER (ORDER BY count(*) DESC, store))::INT AS place, store,
       count(*) AS n_outliers, count(*) FILTER (sales = 0) AS n_zero
FROM {{grubbs_flags}}
GROUP BY store
QUALIFY place <= 10
