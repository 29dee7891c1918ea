-- The ratios per store of the rows in history.
SELECT store,
       coalesce(sum(sales), 0) / nullif(sum(customers), 0) AS sales_per_customer,
       coalesce(sum(sales) FILTER (school_holiday = 1), 0) / nullif(sum(sales), 0)
           AS ratio_on_school_holiday,
       coalesce(sum(sales) FILTER (promo = 1), 0) / nullif(sum(sales), 0) AS ratio_on_promo,
       coalesce(sum(sales) FILTER (day_of_week = 6), 0) / nullif(sum(sales), 0)
           AS ratio_on_saturday
FROM history
GROUP BY store
