SELECT date_day, property_id, property_code, property_name, city, country_code,
       available_room_nights AS available,
       coalesce(occupied_room_nights, 0) AS occupied,
       coalesce(gross_room_revenue, 0) AS revenue
FROM (
    SELECT *, unnest(range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS date_day
    FROM hotel_properties JOIN {{property_inventory}} USING (property_id)
)
LEFT JOIN {{stay_room_nights}} USING (property_id, date_day)
