WITH cells AS (
    SELECT 'stores' AS table_name, column_name, v
    FROM (
        SELECT COLUMNS(* EXCLUDE (store, store_type, assortment, promo_interval))::DOUBLE
        FROM stores
    )
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_days', 'sales', sales FROM store_days
    UNION ALL
    SELECT 'store_days', 'customers', customers FROM store_days
)
SELECT table_name, column_name, count(v) AS n_values, avg(v) AS mean_value,
       stddev_samp(v) AS std_dev, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT * REPLACE (CASE WHEN isfinite(v) THEN v END AS v) FROM cells)
GROUP BY table_name, column_name
