SELECT day_of_week, is_open, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY day_of_week) AS share
FROM store_days
WHERE day_of_week IS NOT NULL
GROUP BY day_of_week, is_open
QUALIFY is_open IS NOT NULL
