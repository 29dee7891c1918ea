-- The medians per store of the rows in history.
SELECT store,
       median(s) AS avg_sales,
       median(c) AS avg_customers,
       median(s) FILTER (known > DATE '2014-07-31') AS avg_year_sales,
       median(c) FILTER (known > DATE '2014-07-31') AS avg_year_customers,
       median(s) FILTER (known > DATE '2015-03-15') AS avg_3months_sales,
       median(c) FILTER (known > DATE '2015-03-15') AS avg_3months_customers,
       median(s) FILTER (known > DATE '2015-06-08') AS avg_week_sales,
       median(c) FILTER (known > DATE '2015-06-08') AS avg_week_customers,
       median(s) FILTER (known = DATE '2015-06-14') AS last_day_sales,
       median(c) FILTER (known = DATE '2015-06-14') AS last_day_customers,
       median(s) FILTER (school_holiday = 1) AS avg_school_holiday_sales,
       median(c) FILTER (school_holiday = 1) AS avg_school_holiday_customers,
       median(s) FILTER (promo = 1) AS avg_promo_sales,
       median(c) FILTER (promo = 1) AS avg_promo_customers
FROM (
    SELECT *, sales::DOUBLE AS s, customers::DOUBLE AS c,
           CASE WHEN sale_date <= DATE '2015-06-15' THEN sale_date END AS known
    FROM history
)
GROUP BY store
