SELECT column_name, count(*) AS n_rows, count(*) FILTER (x IS NULL OR isnan(x)) AS n_missing,
       count(*) FILTER (isinf(x)) AS n_infinite,
       n_infinite = 0 AND (n_missing = 0 OR column_name = 'sales_log') AS passed
FROM {{matrix_cells}}
GROUP BY column_name
