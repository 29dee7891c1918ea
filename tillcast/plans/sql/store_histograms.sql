WITH ages AS {{store_ages}}, samples AS (
    SELECT 'competition_distance' AS series, competition_distance AS v, 100 AS bins FROM stores
    UNION ALL
    SELECT 'competition_open_months', competition_open_months, 100 FROM ages
    UNION ALL
    SELECT 'promo2_days', DATE '2015-08-01' - promo2_start, 100
    FROM ages
    WHERE promo2_start < DATE '2015-08-01'
)
SELECT * FROM {{binned_samples}}
