SELECT file_name, split_part(file_name, '_', 1) AS split, field['Id']::BIGINT AS id,
       field['Store']::BIGINT AS store, field['DayOfWeek']::INT AS day_of_week,
       field['Date']::DATE AS sale_date, field['Sales']::BIGINT AS sales,
       field['Customers']::BIGINT AS customers, field['Open']::INT AS is_open,
       field['Promo']::INT AS promo, field['StateHoliday'] AS state_holiday,
       field['SchoolHoliday']::INT AS school_holiday
FROM {{panel_lines}}
WHERE outcome = 'good'
