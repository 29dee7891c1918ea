-- The lines of the history and future files, each with what becomes of it.
WITH delivered AS (
    SELECT *, ',' AS mark FROM csv_lines WHERE regexp_matches(file_name, '^(train|test)_')
)
SELECT *, CASE
    WHEN skipped THEN 'skipped'
    WHEN field IS NULL THEN 'bad_shape'
    WHEN NOT coalesce(
        regexp_full_match(field['Date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(field['Date'] AS DATE) >= DATE '0001-01-01', false
    ) THEN 'bad_date'
    WHEN field['Store'] IS NULL OR list_bool_or([
        NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS BIGINT) IS NULL
        FOR v IN [field['Id'], field['Store'], field['Sales'], field['Customers']]
        IF v IS NOT NULL
    ]) OR list_bool_or([
        NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS INT) IS NULL
        FOR v IN [field['DayOfWeek'], field['Open'], field['Promo'], field['SchoolHoliday']]
        IF v IS NOT NULL
    ]) THEN 'bad_number'
    ELSE 'good'
END AS outcome
FROM {{split_lines}}
