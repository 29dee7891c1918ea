WITH dates AS (
    SELECT store, sale_date,
           count(*) FILTER (school_holiday = 1 OR state_holiday IN ('a', 'b', 'c')) > 0 AS holiday
    FROM {{panel}}
    GROUP BY store, sale_date
)
SELECT *,
       (sum(holiday::INT) OVER (days ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::INT
           AS holiday_last_week,
       (sum(holiday::INT) OVER (days ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING))::INT
           AS holiday_next_week
FROM dates
WINDOW days AS (PARTITION BY store ORDER BY sale_date)
