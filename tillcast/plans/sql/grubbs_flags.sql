WITH samples AS (
    SELECT *, 'sales_log' AS series, ln(1 + sales::DOUBLE) AS x
    FROM store_days
    WHERE sale_date <= DATE '2015-06-15' AND sales >= 0
)
SELECT row_id, store, sale_date, sales,
       CASE WHEN x BETWEEN low AND high THEN 'zero' ELSE 'grubbs' END AS reason
FROM samples JOIN {{grubbs_survivors}} USING (store)
WHERE x NOT BETWEEN low AND high OR sales = 0
