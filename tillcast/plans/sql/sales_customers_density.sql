SELECT pow(10, floor(20 * log10(customers)) / 20) AS customers_from,
       pow(10, floor(20 * log10(sales)) / 20) AS sales_from, count(*) AS n_rows
FROM store_days
WHERE sales > 0 AND customers > 0
GROUP BY ALL
