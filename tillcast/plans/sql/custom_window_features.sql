SELECT row_id, store, day_of_week, sale_date, sales, customers, is_open, promo, state_holiday,
       school_holiday, received_at,
       median(CASE WHEN sales > 0 THEN sales::DOUBLE END)
           OVER (reports ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_sales,
       sales / recent_sales AS ratio_to_recent,
       count(CASE WHEN promo = 1 THEN 1 END)
           OVER (reports ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)::INT AS promos_ahead
FROM store_days
WINDOW reports AS (PARTITION BY store ORDER BY sale_date, row_id)
