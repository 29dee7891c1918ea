SELECT count(*) AS n_closed, coalesce(sum(sales), 0)::BIGINT AS closed_sales,
       count(*) FILTER (sales <> 0) AS n_with_sales, coalesce(sum(sales), 0) = 0 AS passed
FROM store_days
WHERE is_open = 0
