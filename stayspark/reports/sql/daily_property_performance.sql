WITH cells AS {{hotel_days}}
SELECT date_day, property_id, property_code, property_name, city, available_room_nights,
       occupied_room_nights, total_room_revenue::DECIMAL(14, 2) AS gross_room_revenue,
       occupancy_rate_pct, adr, revpar
FROM {{performance_of_cells}}
