SELECT table_name, column_name, count(*) - count(cell) AS n_missing, count(*) AS n_rows
FROM {{table_cells}}
GROUP BY table_name, column_name
HAVING count(*) > count(cell)
