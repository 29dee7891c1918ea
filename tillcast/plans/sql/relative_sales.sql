-- The days with sales, as a percentage of their store's mean.
SELECT *, 100 * sales / avg(sales) OVER (PARTITION BY store) AS percentage
FROM store_days
WHERE sales > 0
