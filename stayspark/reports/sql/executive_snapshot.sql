WITH stays AS (SELECT * FROM {{valued_bookings}} WHERE booking_status = 'checked_out'),
cash AS (SELECT payment_status, sum(amount) AS moved FROM payments GROUP BY ALL)
SELECT (SELECT count(*) FROM bookings) AS total_bookings,
       count(*) AS completed_bookings,
       (SELECT count(*) FROM bookings WHERE booking_status = 'cancelled') AS cancelled_bookings,
       (SELECT avg(if(booking_status = 'cancelled', 100, 0)) FROM bookings)
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS cancellation_rate_pct,
       sum(revenue)::DECIMAL(18, 2) AS gross_room_revenue,
       ((SELECT moved FROM cash WHERE payment_status = 'captured')
           - (SELECT moved FROM cash WHERE payment_status = 'refunded'))::DECIMAL(18, 2)
           AS net_cash_collected,
       count(DISTINCT guest_id) AS active_guests,
       (sum(revenue) / count(DISTINCT guest_id))::DECIMAL(30, 9)::DECIMAL(18, 2)
           AS revenue_per_active_guest
FROM stays
