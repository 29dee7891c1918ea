SELECT suite, random_state, count(*) AS n_rows,
       sqrt(avg(coalesce(pow(1 - 0.985 * p / y, 2), 0))) AS error_corrected,
       any_value(f) AS best_factor,
       sqrt(avg(coalesce(pow(1 - f * p / y, 2), 0)) FILTER (f IS NOT NULL)) AS error_best
FROM (
    SELECT *, sum(p / y) OVER run / nullif(sum(pow(p / y, 2)) OVER run, 0) AS f
    FROM {{judged_predictions}}
    WINDOW run AS (PARTITION BY suite, random_state)
)
GROUP BY suite, random_state
