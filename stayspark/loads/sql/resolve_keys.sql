SELECT landing_id, r.booking_reference, property_id, room_id, guest_id
FROM raw_bookings r JOIN {{typed_bookings}} USING (landing_id)
WHERE fault IS DISTINCT FROM 'unresolved'
