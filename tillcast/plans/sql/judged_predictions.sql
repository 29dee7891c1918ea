-- The usable predictions as sales p, beside the actual sales y, which are null where they are 0.
SELECT suite, random_state, row_id, store, sale_date, prediction, exp(prediction) - 1 AS p,
       nullif(sales, 0) AS y
FROM (SELECT DISTINCT * FROM run_predictions WHERE prediction BETWEEN -40 AND 40)
JOIN store_days USING (row_id)
WHERE sales >= 0
