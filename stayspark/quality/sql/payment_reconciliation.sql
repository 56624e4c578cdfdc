SELECT booking_id, booking_reference, revenue::DECIMAL(18, 2) AS room_revenue_amount,
       captured_amount, (captured_amount - revenue)::DECIMAL(18, 2) AS difference
FROM {{paid_bookings}}
WHERE booking_status = 'checked_out' AND captured_amount <> revenue
