WITH cells AS (
    SELECT 'store_type' AS column_name, store_type AS column_value, 0 AS size FROM stores
    UNION ALL
    SELECT 'assortment', assortment, 0 FROM stores
    UNION ALL
    SELECT 'school_holiday', school_holiday::VARCHAR, school_holiday FROM {{panel}}
)
SELECT column_name,
       CASE WHEN column_value IS NULL THEN -1 ELSE row_number() OVER (
           PARTITION BY column_name ORDER BY size NULLS LAST, column_value NULLS LAST
       ) - 1 END::INT AS code,
       column_value, count(*) AS n_rows
FROM cells
GROUP BY column_name, column_value, size
