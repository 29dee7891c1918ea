WITH idle AS (SELECT * FROM store_days WHERE is_open = 1 AND sales = 0)
SELECT 'rows' AS measure, 'all' AS flag_value, count(*) AS n FROM idle
UNION ALL
SELECT 'stores', 'all', count(DISTINCT store) FROM idle
UNION ALL
SELECT 'most_in_one_store', 'all', coalesce(max(n), 0)
FROM (SELECT count(*) AS n FROM idle GROUP BY store)
UNION ALL
SELECT measure, flag_value, count(*)
FROM (SELECT COLUMNS('promo|holiday')::VARCHAR FROM idle)
UNPIVOT (flag_value FOR measure IN (promo, state_holiday, school_holiday))
GROUP BY measure, flag_value
