SELECT split, id, store, sale_date, state_code,
       nullif(max_temperature_c, 'NaN'::DOUBLE) AS max_temperature_c,
       nullif(precipitation_mm, 'NaN'::DOUBLE) AS precipitation_mm
FROM {{panel}}
LEFT JOIN store_states USING (store)
LEFT JOIN (SELECT DISTINCT *, weather_date AS sale_date FROM weather_days)
    USING (state_code, sale_date)
