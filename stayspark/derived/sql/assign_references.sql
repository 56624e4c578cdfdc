SELECT booking_id,
       row_number() OVER (ORDER BY property_id, room_id, check_in_date, booking_id)
           AS booking_sequence,
       printf('BKG-%07d', booking_sequence) AS new_reference
FROM bookings
