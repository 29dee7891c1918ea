WITH cells AS MATERIALIZED (
    SELECT column_name, split, if(isfinite(x), round(x, 9), NULL) AS x
    FROM {{matrix_cells}}
    WHERE column_name <> 'sales_log'
), counts AS (
    SELECT column_name, later, x,
           count(*) FILTER (split = 'train') AS in_train, count(*) FILTER (split = later) AS in_later
    FROM cells, (VALUES ('validation'), ('test')) AS splits (later)
    GROUP BY ALL
), shares AS (
    SELECT *,
           sum(in_train) OVER so_far / nullif(sum(in_train) OVER whole, 0)
               - sum(in_later) OVER so_far / nullif(sum(in_later) OVER whole, 0) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY column_name, later, x IS NULL), so_far AS (whole ORDER BY x)
)
SELECT column_name, later AS split,
       sum(if(x IS NULL, 0, in_train))::BIGINT AS n_train_values,
       sum(if(x IS NULL, 0, in_later))::BIGINT AS n_values,
       sum(if(x IS NULL, in_train, 0)) / nullif(sum(in_train), 0) AS train_missing_share,
       sum(if(x IS NULL, in_later, 0)) / nullif(sum(in_later), 0) AS missing_share,
       max(abs(gap)) FILTER (x IS NOT NULL) AS distance
FROM shares
GROUP BY column_name, later
