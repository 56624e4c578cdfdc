WITH single_hotels AS (
    SELECT * FROM hotel_properties QUALIFY count(*) OVER (PARTITION BY property_code) = 1
)
SELECT property_code, room_number, property_id, room_id
FROM rooms JOIN single_hotels USING (property_id)
WHERE property_code <> '' AND room_number <> ''
QUALIFY count(*) OVER (PARTITION BY property_id, room_number) = 1
