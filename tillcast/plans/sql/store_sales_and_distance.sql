SELECT store, count(*) AS n_rows, avg(sales) AS mean_sales,
       nullif(any_value(competition_distance), 'NaN'::DOUBLE) AS competition_distance
FROM store_days LEFT JOIN stores USING (store)
WHERE sales > 0
GROUP BY store
