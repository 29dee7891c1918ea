WITH pairs AS (
    SELECT split, id, store, sale_date, kind,
           CASE WHEN is_open = 1 AND start_date - sale_date BETWEEN 1 AND 5
                THEN 10 + (start_date - sale_date)
                WHEN is_open = 1 AND sale_date - end_date BETWEEN 1 AND 5
                THEN 10 - (sale_date - end_date) END AS k,
           10 * exp(-10) * pow(10, k) / gamma(k + 1) AS weight
    FROM {{panel}} LEFT JOIN {{event_runs}} USING (store)
)
SELECT split, id, store, sale_date,
       coalesce(max(weight) FILTER (kind = 'closure' AND k > 10), 0) AS soon_refurbishments,
       coalesce(max(weight) FILTER (kind = 'closure' AND k < 10), 0) AS was_refurbishments,
       coalesce(max(weight) FILTER (kind = 'promo' AND k > 10), 0) AS soon_promo,
       coalesce(max(weight) FILTER (kind = 'promo' AND k < 10), 0) AS was_promo
FROM pairs
GROUP BY split, id, store, sale_date
