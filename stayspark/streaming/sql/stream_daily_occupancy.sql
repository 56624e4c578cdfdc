WITH as_logged AS (
    SELECT b.* REPLACE (l.booking_status AS booking_status)
    FROM bookings b JOIN {{last_log_rows}} l USING (booking_id)
)
SELECT * FROM (WITH bookings AS (FROM as_logged) FROM {{stay_room_nights}})
