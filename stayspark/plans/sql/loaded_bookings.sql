FROM bookings UNION ALL BY NAME
SELECT 'new ' || landing_id AS booking_id, booking_reference, property_id, guest_id, room_id,
       booked_at, check_in_date, check_out_date, booking_status, booking_channel,
       agreed_nightly_rate
FROM {{booking_verdicts}} WHERE outcome = 'inserted'
