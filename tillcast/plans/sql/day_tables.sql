-- History and future rows with the name of their table.
SELECT 'store_days' AS table_name, * FROM store_days
UNION ALL BY NAME
SELECT 'future_days' AS table_name, * FROM future_days
