WITH delivered AS (
    SELECT *, ';' AS mark
    FROM weather_lines
    WHERE file_name IN (SELECT state_code || '.csv' FROM store_states)
)
SELECT file_name[:-5] AS state_code, field['Date']::DATE AS weather_date,
       field['Max_TemperatureC']::DOUBLE AS max_temperature_c,
       field['Precipitationmm']::DOUBLE AS precipitation_mm
FROM {{split_lines}}
WHERE regexp_full_match(field['Date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(field['Date'] AS DATE) >= DATE '0001-01-01'
  AND regexp_full_match(coalesce(field['Max_TemperatureC'], '0'), '-?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(coalesce(field['Precipitationmm'], '0'), '-?[0-9]+(\.[0-9]+)?')
