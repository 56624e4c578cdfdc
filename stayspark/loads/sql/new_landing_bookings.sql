SELECT * REPLACE (coalesce(fault, if(
           booking_reference IN (SELECT booking_reference FROM bookings)
           OR landing_id > min(landing_id) OVER (PARTITION BY booking_reference, fault),
           'skipped', NULL)) AS fault),
       booking_status NOT IN ('cancelled', 'no_show') AS wants_room
FROM {{typed_bookings}}
