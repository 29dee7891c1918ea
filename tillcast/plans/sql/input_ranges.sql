SELECT column_name, count(*) FILTER (x = 0) AS n_zero, min(x) AS min_value, max(x) AS max_value,
       count(DISTINCT x) <= 1 AS is_constant
FROM {{matrix_cells}}
WHERE column_name <> 'sales_log'
GROUP BY column_name
