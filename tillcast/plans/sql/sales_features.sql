SELECT split, id, store, sale_date, strftime(sale_date, '%Y%m%d')::INT AS date_int, is_open,
       state_holiday, day_of_week, promo,
       CASE WHEN school_holiday IS NULL THEN -1
            ELSE dense_rank() OVER (ORDER BY school_holiday NULLS LAST) - 1
       END::INT AS school_holiday,
       weekofyear(sale_date)::INT AS week_of_year,
       month(sale_date)::INT AS month_of_year,
       year(sale_date)::INT AS calendar_year,
       day(sale_date)::INT AS day_of_month,
       dayofyear(sale_date)::INT AS day_of_year,
       (day_of_week IS NOT DISTINCT FROM 6)::INT AS is_saturday,
       (day_of_week IS NOT DISTINCT FROM 7)::INT AS is_sunday,
       (strftime(sale_date, '%m%d') BETWEEN '1220' AND '1225')::INT AS soon_christmas,
       (strftime(sale_date, '%m%d') BETWEEN '1225' AND '1230')::INT AS was_christmas
FROM {{panel}}
