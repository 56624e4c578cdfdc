SELECT DATE '2023-01-01' + range::INT AS date_day,
       year(date_day)::SMALLINT AS calendar_year,
       quarter(date_day)::SMALLINT AS calendar_quarter,
       month(date_day)::SMALLINT AS calendar_month,
       monthname(date_day) AS month_name,
       weekofyear(date_day)::SMALLINT AS week_of_year,
       isodow(date_day)::SMALLINT AS day_of_week,
       day_of_week >= 6 AS is_weekend
FROM range(DATE '2026-01-01' - DATE '2023-01-01')
