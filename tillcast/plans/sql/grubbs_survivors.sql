-- The Grubbs test on samples(store, series, x), removing one value per step. A value goes if its
-- tail probability, integrated by Simpson's rule, is below 0.05 / 2n.
WITH RECURSIVE steps(store, series, xs) AS (
    SELECT store, series, list(x ORDER BY x) FROM samples WHERE isfinite(x) GROUP BY store, series
    UNION ALL
    SELECT store, series, CASE WHEN below > above THEN xs[2:] ELSE xs[:n - 1] END
    FROM (
        SELECT *, asin(least(greatest(below, above) / spread * sqrt(n) / (n - 1), 1)) AS angle,
               least(pi() / 2 - angle, 10 / sqrt(n - 2)) / 400 AS step
        FROM (
            SELECT *, len(xs) AS n, list_avg(xs) - xs[1] AS below, xs[-1] - list_avg(xs) AS above,
                   list_stddev_samp(xs) AS spread
            FROM steps
            WHERE len(xs) >= 3 AND xs[1] < xs[-1]
        )
    )
    WHERE exp(lgamma((n - 1) / 2) - lgamma((n - 2) / 2)) / sqrt(pi()) * step / 3 * list_sum([
        CASE WHEN i IN (0, 400) THEN 1 ELSE 2 + 2 * (i % 2) END
            * pow(abs(cos(angle + i * step)), n - 3)
        FOR i IN range(401)
    ]) < 0.05 / (2 * n)
)
SELECT store, series, max(xs[1]) AS low, min(xs[-1]) AS high, count(*) - 1 AS n_removed
FROM steps
GROUP BY store, series
