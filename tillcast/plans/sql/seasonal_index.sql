SELECT year(sale_date)::INT AS calendar_year, month(sale_date)::INT AS month_of_year,
       count(*) AS n_rows, avg(percentage) AS relative_sales
FROM {{relative_sales}}
GROUP BY ALL
