WITH movements AS (
    SELECT *, if(payment_status = 'captured', amount, -amount) AS signed_amount
    FROM payments
    WHERE payment_status IN ('captured', 'refunded')
), debts AS (
    SELECT booking_id, if(booking_status IN ('cancelled', 'no_show'), 0, revenue) AS owed
    FROM {{valued_bookings}}
)
SELECT payment_id, booking_id, row_number() OVER statement AS line_number, signed_amount,
       (sum(signed_amount) OVER statement)::DECIMAL(18, 2) AS net_paid,
       (owed - sum(signed_amount) OVER statement)::DECIMAL(18, 2) AS open_amount
FROM movements JOIN debts USING (booking_id)
WINDOW statement AS (PARTITION BY booking_id ORDER BY coalesce(processed_at, created_at),
    payment_id)
