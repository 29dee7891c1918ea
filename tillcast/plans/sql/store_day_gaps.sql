SELECT store, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date) AS n_dates,
       count(*) - count(DISTINCT sale_date) AS n_extra_rows,
       max(sale_date) - min(sale_date) + 1 - count(DISTINCT sale_date) AS n_missing_dates,
       count(*) FILTER (step > 1) AS n_gaps,
       greatest(max(step) - 1, 0) AS longest_gap
FROM (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store ORDER BY sale_date) AS step
    FROM store_days
)
GROUP BY store
