SELECT property_id, date_day, count(*) AS occupied_room_nights,
       sum(agreed_nightly_rate)::DECIMAL(14, 2) AS gross_room_revenue
FROM {{booked_nights}}
WHERE booking_status = 'checked_out'
GROUP BY ALL
