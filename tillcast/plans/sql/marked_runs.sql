-- The runs of at least six consecutive dates in marked(store, kind, sale_date).
SELECT store, kind, min(sale_date) AS start_date, max(sale_date) AS end_date,
       count(*)::INT AS n_days, island = max(island) OVER (PARTITION BY store, kind) AS is_last
FROM (
    SELECT *, sale_date - (row_number() OVER (PARTITION BY store, kind ORDER BY sale_date))::INT
        AS island
    FROM (SELECT DISTINCT store, kind, sale_date FROM marked)
)
GROUP BY store, kind, island
QUALIFY n_days >= 6
