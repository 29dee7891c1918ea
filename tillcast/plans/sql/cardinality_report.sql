SELECT table_name, column_name, count(*) AS n_distinct, sum(n)::BIGINT AS n_rows
FROM (SELECT table_name, column_name, cell, count(*) AS n FROM {{table_cells}} GROUP BY ALL)
GROUP BY table_name, column_name
