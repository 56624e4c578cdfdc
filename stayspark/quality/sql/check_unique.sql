WITH keyed(table_name, rule_name, row_key, business_key) AS (
    SELECT 'hotel_properties', 'property_code', property_id, [property_code] FROM hotel_properties
    UNION ALL
    SELECT 'room_types', 'property_id,room_type_code', room_type_id, [property_id, room_type_code]
    FROM room_types
    UNION ALL
    SELECT 'rooms', 'property_id,room_number', room_id, [property_id, room_number] FROM rooms
    UNION ALL
    SELECT 'guests', 'guest_reference', guest_id, [guest_reference] FROM guests
    UNION ALL
    SELECT 'bookings', 'booking_reference', booking_id, [booking_reference] FROM bookings
    UNION ALL
    SELECT 'payments', 'payment_reference', payment_id, [payment_reference] FROM payments
)
SELECT table_name, rule_name, row_key,
       count(*) OVER (PARTITION BY table_name, business_key) AS copies
FROM keyed
QUALIFY copies > 1
