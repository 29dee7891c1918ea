WITH keyed AS (
    SELECT 'store' AS grouped_by, store::TEXT AS group_key, * FROM store_days
    UNION ALL
    SELECT 'state', state_code, store_days.* FROM store_days LEFT JOIN store_states USING (store)
), figures AS (
    SELECT grouped_by, group_key,
           coalesce(sum(sales), 0) AS all_sales,
           sum(customers) AS all_customers,
           coalesce(sum(sales) FILTER (school_holiday = 1), 0) AS school_holiday_sales,
           coalesce(sum(sales) FILTER (promo = 1), 0) AS promo_sales,
           coalesce(sum(sales) FILTER (day_of_week = 6), 0) AS saturday_sales,
           median(sales::DOUBLE) FILTER (sales > 0) AS usual_sales
    FROM keyed
    GROUP BY grouped_by, group_key
)
SELECT grouped_by, row_id, group_key, sales,
       all_sales / nullif(all_customers, 0) AS sales_per_customer,
       school_holiday_sales / nullif(all_sales, 0) AS ratio_on_school_holiday,
       promo_sales / nullif(all_sales, 0) AS ratio_on_promo,
       saturday_sales / nullif(all_sales, 0) AS ratio_on_saturday,
       sales / nullif(all_sales, 0) AS sales_share,
       sales / usual_sales AS ratio_to_median
FROM keyed LEFT JOIN figures USING (grouped_by, group_key)
