WITH taken AS (
    SELECT segment, segment_value, sale_date, sales, last_day(sale_date) AS month_end
    FROM (SELECT * FROM store_days JOIN stores USING (store) WHERE sales > 0)
    UNPIVOT (segment_value FOR segment IN (store_type, assortment))
), months AS (
    SELECT DISTINCT segment, segment_value, last_day(
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))
    ) AS month_end
    FROM taken
    GROUP BY segment, segment_value
)
SELECT segment, segment_value, month_end, count(sales) AS n_rows,
       coalesce(sum(sales), 0)::BIGINT AS sales
FROM months LEFT JOIN taken USING (segment, segment_value, month_end)
GROUP BY segment, segment_value, month_end
