SELECT month(sale_date)::INT AS month_of_year, count(*) AS n_rows,
       count(*) FILTER (outlier) AS n_outliers, avg(given.sales) AS mean_given,
       avg(repaired.sales) AS mean_repaired,
       count(*) FILTER (repaired.sales = 0 AND sale_date <= DATE '2015-06-15') AS n_zero_train,
       count(*) FILTER (repaired.sales = 0 AND sale_date > DATE '2015-06-15') AS n_zero_validation
FROM store_days AS given JOIN {{impute_outliers}} AS repaired USING (row_id, sale_date)
GROUP BY 1
