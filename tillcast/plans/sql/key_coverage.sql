SELECT table_name,
       count(DISTINCT d.store) AS n_stores,
       count(DISTINCT d.store) FILTER (s.store IS NULL) AS n_unknown_stores,
       count(d.store) FILTER (s.store IS NULL) AS n_unknown_rows,
       count(d.store) FILTER (s.store IS NULL) = 0 AS covered
FROM (VALUES ('store_days'), ('future_days')) AS t(table_name)
LEFT JOIN {{day_tables}} AS d USING (table_name)
LEFT JOIN stores AS s ON s.store = d.store
GROUP BY table_name
