SELECT store, last_day(sale_date) AS month_end, count(*) AS n_rows, sum(sales)::BIGINT AS sales,
       coalesce(sum(customers), 0)::BIGINT AS customers
FROM store_days
WHERE sales > 0
GROUP BY 1, 2
