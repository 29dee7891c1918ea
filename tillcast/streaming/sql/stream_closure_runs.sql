WITH marked AS (SELECT store, 'closure' AS kind, sale_date FROM store_days WHERE is_open = 0)
SELECT * EXCLUDE (kind) FROM {{marked_runs}}
