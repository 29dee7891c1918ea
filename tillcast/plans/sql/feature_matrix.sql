WITH repaired AS {{impute_outliers}}, history AS (
    SELECT repaired.*, day_of_week, promo, school_holiday
    FROM repaired JOIN store_days USING (row_id)
), days AS (
    SELECT f.*, coalesce(outlier, false) AS outlier, sales_log, sales, customers
    FROM {{sales_features}} AS f LEFT JOIN repaired ON row_id = id AND split <> 'test'
)
SELECT split, id, store, sale_date, date_int, is_open, state_holiday, promo2, promo_interval,
       outlier, state_code, sales_log, sales, customers, day_of_week, promo, school_holiday,
       week_of_year, month_of_year, calendar_year, day_of_month, day_of_year, is_saturday,
       is_sunday, soon_christmas, was_christmas, medians.* EXCLUDE (store), holiday_last_week,
       holiday_next_week, store_type, assortment, competition_distance, competition_open_since,
       promo2_weeks, months_since_promo2, soon_refurbishments, was_refurbishments, soon_promo,
       was_promo, ratios.* EXCLUDE (store), max_temperature_c, precipitation_mm
FROM days
JOIN {{promo_cycle_recency}} USING (split, id, store, sale_date)
JOIN {{event_proximity}} USING (split, id, store, sale_date)
JOIN {{join_weather}} USING (split, id, store, sale_date)
JOIN {{holiday_windows}} USING (store, sale_date)
LEFT JOIN {{store_features}} USING (store)
LEFT JOIN {{history_medians}} AS medians USING (store)
LEFT JOIN {{history_ratios}} AS ratios USING (store)
