SELECT (row_number() OVER (ORDER BY count(*) DESC, opening_label))::INT AS place,
       opening_label, count(*) AS n_stores
FROM {{store_ages}}
GROUP BY opening_label
QUALIFY place <= 10
