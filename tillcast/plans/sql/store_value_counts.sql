SELECT column_name, column_value, count(*) AS n_stores,
       count(*) / (SELECT count(*) FROM stores) AS share
FROM (SELECT store_type, assortment, promo2::VARCHAR AS promo2, promo_interval FROM stores)
UNPIVOT (column_value FOR column_name IN (store_type, assortment, promo2, promo_interval))
GROUP BY column_name, column_value
