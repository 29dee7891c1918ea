WITH taken AS (
    SELECT *, last_day(sale_date) AS month_end FROM store_days WHERE sales > 0
), months AS (
    SELECT DISTINCT last_day(
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))
    ) AS month_end
    FROM taken
)
SELECT month_end, count(row_id) AS n_rows, coalesce(sum(sales), 0)::BIGINT AS sales,
       coalesce(sum(customers), 0)::BIGINT AS customers
FROM months LEFT JOIN taken USING (month_end)
GROUP BY month_end
