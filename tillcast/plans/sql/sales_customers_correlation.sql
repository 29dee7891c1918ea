SELECT column_a, column_b, n_pairs, CASE WHEN isfinite(r) THEN r END AS correlation
FROM (
    SELECT 'sales' AS column_a, 'sales' AS column_b, count(sales) AS n_pairs,
           corr(sales, sales) AS r
    FROM store_days
    UNION ALL
    SELECT 'sales', 'customers', count(sales + customers), corr(sales, customers) FROM store_days
    UNION ALL
    SELECT 'customers', 'sales', count(sales + customers), corr(customers, sales) FROM store_days
    UNION ALL
    SELECT 'customers', 'customers', count(customers), corr(customers, customers) FROM store_days
)
