WITH labelled AS (
    SELECT property_code, room_type_name, booking_channel, booking_status,
           if(booking_status = 'checked_out', revenue, NULL) AS earned,
           if(booking_status = 'checked_out', agreed_nightly_rate, NULL) AS rate
    FROM {{valued_bookings}}
    JOIN hotel_properties USING (property_id)
    JOIN (SELECT room_id, room_type_name FROM rooms JOIN room_types USING (room_type_id))
        USING (room_id)
)
SELECT property_code, room_type_name, booking_channel, count(*) AS total_bookings,
       count(earned) AS completed_bookings, sum(earned)::DECIMAL(18, 2) AS completed_room_revenue,
       avg(if(booking_status = 'cancelled', 100, 0))::DECIMAL(30, 9)::DECIMAL(18, 2)
           AS cancellation_rate_pct,
       avg(rate)::DECIMAL(30, 9)::DECIMAL(18, 2) AS avg_nightly_rate
FROM labelled
GROUP BY ALL
ORDER BY completed_room_revenue DESC NULLS LAST, property_code, room_type_name, booking_channel
