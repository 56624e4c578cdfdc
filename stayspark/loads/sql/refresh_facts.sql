WITH no_bookings AS (SELECT * FROM bookings WHERE false),
fresh AS (
    WITH bookings AS (FROM no_bookings)
    SELECT *, if(booking_status IN ('checked_out', 'cancelled'),
                 round(room_revenue_amount * 0.25, 2), 0) AS deposit,
           if(booking_status = 'checked_out', round(room_revenue_amount * 0.75, 2), 0) AS balance,
           if(booking_status = 'cancelled', deposit, 0) AS refund
    FROM {{booking_verdicts}}
    WHERE outcome = 'inserted'
)
SELECT booking_reference, booking_status, room_revenue_amount, 1::BIGINT AS history_rows,
       (sign(deposit) + sign(balance) + sign(refund))::BIGINT AS payment_rows,
       (deposit + balance)::DECIMAL(18, 2) AS captured_amount,
       refund::DECIMAL(18, 2) AS refunded_amount
FROM fresh
