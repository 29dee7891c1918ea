SELECT report.*,
       len(list_filter([day_of_week IS NULL, sales IS NULL, customers IS NULL, is_open IS NULL,
                        promo IS NULL, state_holiday IS NULL, school_holiday IS NULL],
                       lambda missing: missing))::INT AS n_missing,
       CASE WHEN is_open = 1 AND sale_date - promo_date <= 5
            THEN (sale_date - promo_date)::INT END AS days_after_promo
FROM store_days AS report
ASOF LEFT JOIN (SELECT DISTINCT store, sale_date AS promo_date FROM store_days WHERE promo = 1) AS p
    ON report.store = p.store AND sale_date > promo_date
