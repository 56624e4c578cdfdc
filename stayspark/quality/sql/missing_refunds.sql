SELECT booking_id, booking_reference, cancelled_at, captured_amount
FROM {{paid_bookings}}
WHERE booking_status = 'cancelled' AND NOT is_refunded
