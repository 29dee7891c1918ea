SELECT store,
       CASE WHEN store_type IS NULL THEN -1
            ELSE dense_rank() OVER (ORDER BY store_type NULLS LAST) - 1 END::INT AS store_type,
       CASE WHEN assortment IS NULL THEN -1
            ELSE dense_rank() OVER (ORDER BY assortment NULLS LAST) - 1 END::INT AS assortment,
       CASE WHEN isfinite(competition_distance) AND competition_distance >= 0
            THEN floor(ln(1 + floor(competition_distance)))::INT END AS competition_distance,
       CASE WHEN competition_open_since_month BETWEEN 1 AND 12
             AND competition_open_since_year BETWEEN 1 AND 9999
            THEN DATE '2015-08-01'
                - make_date(competition_open_since_year, competition_open_since_month, 1)
       END::INT AS competition_open_since,
       CASE WHEN promo2_since_year IS NULL THEN -1
            ELSE (2015 - promo2_since_year::BIGINT) * 52 + promo2_since_week END AS promo2_weeks,
       promo2, promo_interval
FROM stores
