SELECT state_holiday, school_holiday, promo, count(*) AS n_rows,
       coalesce(sum(sales), 0)::BIGINT AS sales
FROM store_days
WHERE state_holiday IS NOT NULL AND school_holiday IS NOT NULL AND promo IS NOT NULL
GROUP BY state_holiday, school_holiday, promo
