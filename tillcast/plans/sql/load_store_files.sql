WITH delivered AS (SELECT *, ',' AS mark FROM csv_lines WHERE starts_with(file_name, 'store_'))
SELECT file_name, field['Store']::BIGINT AS store, field['StoreType'] AS store_type,
       field['Assortment'] AS assortment,
       field['CompetitionDistance']::DOUBLE AS competition_distance,
       field['CompetitionOpenSinceMonth']::INT AS competition_open_since_month,
       field['CompetitionOpenSinceYear']::INT AS competition_open_since_year,
       field['Promo2']::INT AS promo2, field['Promo2SinceWeek']::INT AS promo2_since_week,
       field['Promo2SinceYear']::INT AS promo2_since_year, field['PromoInterval'] AS promo_interval
FROM {{split_lines}}
WHERE regexp_full_match(field['Store'], '-?[0-9]+')
  AND try_cast(field['Store'] AS BIGINT) IS NOT NULL
  AND regexp_full_match(coalesce(field['CompetitionDistance'], '0'), '-?[0-9]+(\.[0-9]+)?')
  AND isfinite(try_cast(coalesce(field['CompetitionDistance'], '0') AS DOUBLE))
  AND list_bool_and([
      v IS NULL OR (regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INT) IS NOT NULL)
      FOR v IN [field['CompetitionOpenSinceMonth'], field['CompetitionOpenSinceYear'],
                field['Promo2'], field['Promo2SinceWeek'], field['Promo2SinceYear']]
  ])
