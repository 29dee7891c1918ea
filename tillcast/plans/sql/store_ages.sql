WITH weeks AS (
    SELECT *, coalesce(promo2_since_year, 2100) AS y, coalesce(promo2_since_week, 1) AS w
    FROM stores
), starts AS (
    SELECT *, CASE WHEN y BETWEEN 1600 AND 9998 AND w BETWEEN 0 AND 53 THEN
        make_date(y, 1, 1) + (7 - isodow(make_date(y, 1, 1)) + 7 * (w - 1) + 1)::INT
    END AS promo2_start
    FROM weeks
)
SELECT store,
       coalesce(competition_open_since_year, 0) || '-' || coalesce(competition_open_since_month, 0)
           AS opening_label,
       12 * (2015 - competition_open_since_year::BIGINT) + 8 - competition_open_since_month
           AS competition_open_months,
       promo2_start,
       CASE WHEN promo2_start < DATE '2015-08-01' THEN (DATE '2015-08-01' - promo2_start) / 30 END
           AS promo2_months
FROM starts
