SELECT store, sale_date, row_id, day_of_week, sales, customers, is_open, promo, state_holiday,
       school_holiday
FROM store_days
QUALIFY row_number() OVER (PARTITION BY store, sale_date ORDER BY received_at DESC, row_id DESC) = 1
