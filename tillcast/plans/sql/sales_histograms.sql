WITH samples AS (
    SELECT 'sales' AS series, sales::DOUBLE AS v, 150 AS bins FROM store_days
    UNION ALL SELECT 'customers', customers, 150 FROM store_days
    UNION ALL SELECT 'open_sales', sales, 150 FROM store_days WHERE is_open = 1
    UNION ALL SELECT 'open_customers', customers, 150 FROM store_days WHERE is_open = 1
)
SELECT * FROM {{binned_samples}}
