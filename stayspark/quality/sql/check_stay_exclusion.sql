WITH candidates AS (
    SELECT * FROM {{typed_bookings}}
    WHERE booking_reference IS NOT NULL AND room_id IS NOT NULL AND check_out_date > check_in_date
      AND booking_status IN ('pending', 'confirmed', 'checked_in', 'checked_out')
), others AS (
    SELECT room_id, booking_reference, check_in_date, check_out_date, true AS is_stored
    FROM {{valued_bookings}} WHERE holds_room
    UNION ALL
    SELECT room_id, booking_reference, check_in_date, check_out_date, false FROM candidates
)
SELECT c.landing_id, c.room_id, count_if(o.is_stored)::BIGINT AS stored_conflicts,
       count_if(NOT o.is_stored)::BIGINT AS incoming_conflicts
FROM candidates c
JOIN others o ON o.room_id = c.room_id AND o.booking_reference <> c.booking_reference
    AND o.check_in_date < c.check_out_date AND c.check_in_date < o.check_out_date
GROUP BY ALL
