SELECT split, count(*) AS n_rows, count(DISTINCT store) AS n_stores,
       count(*) FILTER (sales >= 0 AND (split <> 'train' OR best > 0)) AS n_labelled,
       min(sale_date) AS first_date, max(sale_date) AS last_date,
       58 AS n_columns, 44 AS n_inputs, true AS reused
FROM (SELECT *, max(sales) OVER (PARTITION BY store) AS best FROM {{panel}})
GROUP BY split
