WITH history AS (SELECT * FROM store_days)
SELECT * FROM {{history_medians}}
