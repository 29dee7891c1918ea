WITH usable AS (
    SELECT *,
           if(isfinite(competition_distance) AND competition_distance >= 0,
              competition_distance, NULL) AS distance,
           if(competition_open_since_month BETWEEN 1 AND 12, competition_open_since_month, NULL) AS m,
           if(competition_open_since_year BETWEEN 1 AND 9999, competition_open_since_year, NULL) AS y
    FROM stores
), usual AS (
    SELECT median(distance) AS usual_distance, quantile_disc(make_date(y, m, 1), 0.5) AS opening
    FROM usable
)
SELECT store, store_type, assortment,
       coalesce(distance, usual_distance) AS competition_distance,
       coalesce(m, month(opening))::INT AS competition_open_since_month,
       coalesce(y, year(opening))::INT AS competition_open_since_year,
       promo2, promo2_since_week, promo2_since_year, promo_interval,
       distance IS NULL AND usual_distance IS NOT NULL AS distance_filled,
       (m IS NULL OR y IS NULL) AND opening IS NOT NULL AS opening_filled
FROM usable, usual
