SELECT 'room_types' AS table_name, 'property_id' AS rule_name, room_type_id AS row_key,
       property_id AS missing_id
FROM room_types ANTI JOIN hotel_properties USING (property_id)
UNION ALL
SELECT 'rooms', 'property_id', room_id, property_id
FROM rooms ANTI JOIN hotel_properties USING (property_id)
UNION ALL
SELECT 'rooms', 'room_type_id', room_id, room_type_id
FROM rooms ANTI JOIN room_types USING (room_type_id, property_id)
UNION ALL
SELECT 'bookings', 'property_id', booking_id, property_id
FROM bookings ANTI JOIN hotel_properties USING (property_id)
UNION ALL
SELECT 'bookings', 'guest_id', booking_id, guest_id FROM bookings ANTI JOIN guests USING (guest_id)
UNION ALL
SELECT 'bookings', 'room_id', booking_id, room_id
FROM bookings ANTI JOIN rooms USING (room_id, property_id)
UNION ALL
SELECT 'payments', 'booking_id', payment_id, booking_id
FROM payments ANTI JOIN bookings USING (booking_id)
UNION ALL
SELECT 'payments', 'related_payment_id', payment_id, related_payment_id
FROM payments WHERE related_payment_id NOT IN (SELECT payment_id FROM payments)
UNION ALL
SELECT DISTINCT 'booking_status_log', 'booking_id', change_seq::TEXT, booking_id
FROM booking_status_log ANTI JOIN bookings USING (booking_id)
