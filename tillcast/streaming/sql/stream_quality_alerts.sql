SELECT row_id, 'closed_with_sales' AS rule, store, sale_date
FROM store_days WHERE is_open = 0 AND sales <> 0
UNION ALL
SELECT row_id, 'open_without_sales', store, sale_date
FROM store_days WHERE is_open = 1 AND sales = 0
UNION ALL
SELECT row_id, 'unknown_store', store, sale_date
FROM store_days WHERE store NOT IN (SELECT store FROM stores)
UNION ALL
SELECT row_id, 'missing_value', store, sale_date
FROM store_days WHERE row_id NOT IN (SELECT row_id FROM store_days WHERE COLUMNS(*) IS NOT NULL)
