WITH samples AS (
    SELECT column_name AS series, x AS v, 10 AS bins
    FROM {{matrix_cells}}
    WHERE column_name IN (
        'store_type', 'assortment', 'competition_distance', 'competition_open_since', 'promo2_weeks'
    )
)
SELECT * FROM {{binned_samples}}
