-- The histogram of each series in samples(series, v, bins).
WITH ranges AS (
    SELECT series, bins,
           min(v) - 0.5 * (min(v) = max(v))::INT AS lo,
           max(v) + 0.5 * (min(v) = max(v))::INT AS hi
    FROM samples
    WHERE isfinite(v)
    GROUP BY series, bins
), filled AS (
    SELECT series, least(1 + floor(bins * (v - lo) / (hi - lo)), bins) AS bin, count(*) AS n
    FROM samples JOIN ranges USING (series, bins)
    WHERE isfinite(v)
    GROUP BY ALL
)
SELECT series, bin::INT AS bin, lo + (hi - lo) * (bin - 1) / bins AS lower_edge,
       lo + (hi - lo) * bin / bins AS upper_edge, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM ranges)
LEFT JOIN filled USING (series, bin)
