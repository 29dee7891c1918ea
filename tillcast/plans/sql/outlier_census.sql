WITH samples AS (
    SELECT store, column_name AS series, x
    FROM {{matrix_cells}}
    WHERE split = 'train' AND column_name <> 'sales_log'
)
SELECT store, series AS column_name, n_removed AS n_outliers
FROM {{grubbs_survivors}}
WHERE n_removed > 0
