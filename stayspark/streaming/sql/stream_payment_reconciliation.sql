SELECT booking_id, revenue::DECIMAL(18, 2) AS room_revenue_amount,
       count(amount) AS captured_payments,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS captured_amount,
       ['underpaid', 'settled', 'overpaid'][sign(captured_amount - revenue)::INT + 2] AS settlement
FROM {{valued_bookings}}
LEFT JOIN (SELECT booking_id, amount FROM payments
    WHERE payment_status = 'captured') USING (booking_id)
WHERE booking_status = 'checked_out'
GROUP BY booking_id, revenue
