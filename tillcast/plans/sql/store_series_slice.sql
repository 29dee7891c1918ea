SELECT row_id, store, row_number() OVER (PARTITION BY store ORDER BY sale_date, row_id) AS place,
       sale_date, sales, is_open
FROM store_days
WHERE sale_date > DATE '2014-05-03' AND sale_date < DATE '2014-08-08'
