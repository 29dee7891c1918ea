SELECT table_name, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date) AS n_dates, count(sale_date) AS n_rows,
       count(sale_date) / nullif(count(DISTINCT sale_date), 0) AS rows_per_date
FROM (VALUES ('store_days'), ('future_days')) AS t(table_name)
LEFT JOIN {{day_tables}} USING (table_name)
GROUP BY table_name
