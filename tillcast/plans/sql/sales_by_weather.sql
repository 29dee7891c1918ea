WITH weather AS (
    SELECT DISTINCT state_code, weather_date AS sale_date, measure, v
    FROM weather_days UNPIVOT (v FOR measure IN (max_temperature_c, precipitation_mm))
    WHERE isfinite(v)
)
SELECT state_code, measure, count(*) AS n_rows,
       CASE WHEN min(v) < max(v) AND min(percentage) < max(percentage)
            THEN corr(percentage, v) END AS correlation
FROM {{relative_sales}}
JOIN store_states USING (store)
JOIN weather USING (state_code, sale_date)
GROUP BY state_code, measure
