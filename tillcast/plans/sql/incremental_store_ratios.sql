SELECT *
FROM (
    SELECT store, count(*) AS n_rows,
           count(*) FILTER (received_at >= TIMESTAMP '2015-06-16 00:00:00') AS n_new
    FROM store_days
    GROUP BY store
)
JOIN {{store_ratios}} USING (store)
