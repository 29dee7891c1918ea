SELECT store,
       (row_number() OVER (
           PARTITION BY store ORDER BY sale_date DESC, split = 'test' DESC, id DESC
       ))::INT AS place,
       split, id, sale_date, is_open, sales
FROM {{panel}}
QUALIFY place <= 5
