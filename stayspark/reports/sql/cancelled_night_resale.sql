WITH nights AS (SELECT * FROM {{booked_nights}} WHERE year(date_day) BETWEEN 2023 AND 2025),
sold AS (
    SELECT DISTINCT room_id, date_day, true AS resold FROM nights
    WHERE booking_status = 'checked_out'
)
SELECT property_id, booking_channel, count(DISTINCT booking_id) AS cancelled_bookings,
       count(*) AS cancelled_nights, count(resold) AS resold_nights,
       sum(agreed_nightly_rate)::DECIMAL(18, 2) AS cancelled_revenue,
       sum(if(resold, 0, agreed_nightly_rate))::DECIMAL(18, 2) AS lost_revenue
FROM nights LEFT JOIN sold USING (room_id, date_day)
WHERE booking_status = 'cancelled'
GROUP BY ALL
