WITH panel AS {{panel}}, marked AS (
    SELECT store, 'closure' AS kind, sale_date FROM panel WHERE is_open = 0
    UNION ALL
    SELECT store, 'promo', sale_date FROM panel WHERE promo = 1
)
SELECT * EXCLUDE (is_last) FROM {{marked_runs}} WHERE NOT is_last
