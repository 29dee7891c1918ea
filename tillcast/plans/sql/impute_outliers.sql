WITH marked AS (
    SELECT *, row_id IN (SELECT row_id FROM {{grubbs_flags}}) AS outlier,
           CASE WHEN sales >= 0 THEN ln(1 + sales::DOUBLE) END AS x
    FROM store_days
), usual AS (
    SELECT store, median(sales::DOUBLE) AS usual_sales, median(x) AS usual_x
    FROM marked
    WHERE sales > 0
    GROUP BY store
)
SELECT row_id, store, sale_date, outlier,
       CASE WHEN outlier THEN usual_sales ELSE sales END AS sales,
       CASE WHEN outlier THEN usual_x ELSE x END AS sales_log, customers
FROM marked LEFT JOIN usual USING (store)
