SELECT * FROM {{valued_bookings}}
WHERE booking_status = 'checked_out' AND guest_id IN (SELECT guest_id FROM guests)
