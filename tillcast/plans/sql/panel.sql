-- History and future rows in one table.
SELECT CASE WHEN sale_date <= DATE '2015-06-15' THEN 'train' ELSE 'validation' END AS split,
       row_id AS id, * EXCLUDE (row_id, received_at)
FROM store_days
UNION ALL BY NAME
SELECT 'test' AS split, * FROM future_days
