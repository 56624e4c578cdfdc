WITH cells AS (
    SELECT property_id, day_of_week, is_weekend, revenue, occupied, available
    FROM {{hotel_days}} JOIN {{date_dimension}} USING (date_day)
)
SELECT * FROM {{performance_of_cells}}
