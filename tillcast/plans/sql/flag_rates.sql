SELECT table_name,
       count(store) AS n_rows,
       avg(coalesce(is_open, 0)) FILTER (store IS NOT NULL) AS open_share,
       avg(coalesce(promo, 0)) FILTER (store IS NOT NULL) AS promo_share,
       avg((state_holiday IS DISTINCT FROM '0')::INT) FILTER (store IS NOT NULL)
           AS state_holiday_share,
       avg((school_holiday IS DISTINCT FROM 0)::INT) FILTER (store IS NOT NULL)
           AS school_holiday_share
FROM (VALUES ('store_days'), ('future_days')) AS t(table_name)
LEFT JOIN {{day_tables}} USING (table_name)
GROUP BY table_name
