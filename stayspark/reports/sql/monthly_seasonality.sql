WITH cells AS (
    SELECT calendar_month, month_name, revenue, occupied, available
    FROM {{hotel_days}} JOIN {{date_dimension}} USING (date_day)
)
SELECT * FROM {{performance_of_cells}} ORDER BY calendar_month
