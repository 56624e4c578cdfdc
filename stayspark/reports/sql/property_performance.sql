WITH cells AS (SELECT * EXCLUDE (date_day, country_code) FROM {{hotel_days}})
SELECT * FROM {{performance_of_cells}} ORDER BY total_room_revenue DESC, property_id
