WITH slid AS (
    SELECT split, id, store, sale_date, median(sales::DOUBLE) OVER recent AS s,
           median(customers::DOUBLE) OVER recent AS c
    FROM {{panel}}
    WINDOW recent AS (PARTITION BY store ORDER BY sale_date, split = 'test', id ROWS 6 PRECEDING)
)
SELECT split, id, store, sale_date,
       coalesce(s, median(s) OVER (PARTITION BY store)) AS rolling_sales,
       coalesce(c, median(c) OVER (PARTITION BY store)) AS rolling_customers
FROM slid
