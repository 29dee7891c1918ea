-- The target and every model input of every matrix row.
SELECT split, store, column_name, x
FROM (
    SELECT split, store, COLUMNS(* EXCLUDE (
        split, id, store, sale_date, date_int, is_open, state_holiday, promo2, promo_interval,
        outlier, state_code, sales, customers
    ))::DOUBLE
    FROM {{feature_matrix}}
)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (split, store))))
