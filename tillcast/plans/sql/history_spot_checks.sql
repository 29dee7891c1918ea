SELECT count(*) AS n_rows,
       count(*) FILTER (sales = 0) AS n_zero,
       count(*) FILTER (sales = 0 AND is_open = 1) AS n_open_zero,
       count(*) FILTER (sales = 0 AND sale_date < DATE '2015-06-15') AS n_early_zero,
       count(customers) FILTER (sales = 0 AND sale_date < DATE '2015-06-15')
           AS n_early_zero_with_customers,
       median(sales::DOUBLE) FILTER (sales > 0) AS median_positive_sales
FROM store_days
