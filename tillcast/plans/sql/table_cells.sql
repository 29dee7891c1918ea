-- Every value of the three input tables as text; null if it is missing.
SELECT 'store_days' AS table_name, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM store_days)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'future_days', column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM future_days)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stores', column_name, cell
FROM (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (nullif(competition_distance, 'NaN'::DOUBLE) AS competition_distance)
        FROM stores
    )
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
