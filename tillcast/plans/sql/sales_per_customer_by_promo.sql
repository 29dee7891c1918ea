SELECT promo, count(sales / nullif(customers, 0)) AS n_ratios,
       avg(sales / nullif(customers, 0)) AS mean_sales_per_customer
FROM store_days
WHERE promo IN (0, 1)
GROUP BY promo
