SELECT b.*,
       (SELECT coalesce(sum(amount), 0) FROM payments p
        WHERE p.booking_id = b.booking_id AND payment_status = 'captured')::DECIMAL(18, 2)
           AS captured_amount,
       b.booking_id IN (SELECT booking_id FROM payments
                        WHERE payment_type = 'refund' AND payment_status = 'refunded')
                            AS is_refunded
FROM {{valued_bookings}} b
