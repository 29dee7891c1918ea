WITH restarts AS (
    SELECT DISTINCT store, list_position(
        ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sept', 'Oct', 'Nov', 'Dec'],
        unnest(string_split(promo_interval, ','))
    ) AS restart
    FROM stores
    WHERE promo2 IS DISTINCT FROM 0
      AND (2015 - promo2_since_year::BIGINT) * 52 + promo2_since_week >= 0
), gaps AS (
    SELECT split, id, store, sale_date,
           min(month(sale_date) - restart) FILTER (restart <= month(sale_date)) AS g
    FROM {{panel}} LEFT JOIN restarts USING (store)
    GROUP BY split, id, store, sale_date
)
SELECT split, id, store, sale_date,
       CASE WHEN g <= 6 THEN exp(-6) * pow(6, 6 - g) / gamma(7 - g) ELSE 0 END
           AS months_since_promo2
FROM gaps
