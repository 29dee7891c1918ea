SELECT kind,
       (sale_date - CASE WHEN sale_date < start_date THEN start_date ELSE end_date END)::INT
           AS day_offset,
       count(*) AS n_rows, avg(percentage) AS relative_sales
FROM {{relative_sales}} JOIN {{event_runs}} USING (store)
WHERE is_open = 1
  AND (start_date - sale_date BETWEEN 1 AND 5 OR sale_date - end_date BETWEEN 1 AND 5)
GROUP BY ALL
