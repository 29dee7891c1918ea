WITH grouped AS (
    SELECT 'state_holiday' AS factor, state_holiday AS factor_value, sales
    FROM store_days WHERE sales > 0
    UNION ALL
    SELECT 'school_holiday', school_holiday::VARCHAR, sales FROM store_days WHERE sales > 0
    UNION ALL
    SELECT 'promo', promo::VARCHAR, sales FROM store_days WHERE is_open = 1
    UNION ALL
    SELECT 'day_of_week', day_of_week::VARCHAR, sales FROM store_days
), boxes AS (
    SELECT factor, factor_value, quantile_cont(sales::DOUBLE, 0.25) AS q1,
           quantile_cont(sales::DOUBLE, 0.5) AS q2, quantile_cont(sales::DOUBLE, 0.75) AS q3
    FROM grouped
    GROUP BY factor, factor_value
)
SELECT factor, factor_value, count(*) AS n_rows, q1, q2, q3,
       min(sales) FILTER (sales >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(sales) FILTER (sales <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (sales < q1 - 1.5 * (q3 - q1)) AS n_below,
       count(*) FILTER (sales > q3 + 1.5 * (q3 - q1)) AS n_above
FROM grouped JOIN boxes USING (factor, factor_value)
WHERE sales IS NOT NULL
GROUP BY factor, factor_value, q1, q2, q3
