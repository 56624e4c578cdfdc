-- Every value of the six core tables, as text.
WITH stored(table_name, row_id, content) AS (
    SELECT 'hotel_properties', property_id, t::MAP(TEXT, TEXT) FROM hotel_properties t
    UNION ALL SELECT 'room_types', room_type_id, t::MAP(TEXT, TEXT) FROM room_types t
    UNION ALL SELECT 'rooms', room_id, t::MAP(TEXT, TEXT) FROM rooms t
    UNION ALL SELECT 'guests', guest_id, t::MAP(TEXT, TEXT) FROM guests t
    UNION ALL SELECT 'bookings', booking_id, t::MAP(TEXT, TEXT) FROM bookings t
    UNION ALL SELECT 'payments', payment_id, t::MAP(TEXT, TEXT) FROM payments t
)
SELECT table_name, row_id, unnest(map_keys(content)) AS column_name,
       generate_subscripts(map_keys(content), 1) AS place, unnest(map_values(content)) AS stored
FROM stored
