WITH instalments AS (
    SELECT booking_id, booking_reference, revenue,
           unnest(['deposit', 'balance']) AS payment_type,
           unnest([0.25, 0.75]) AS part,
           unnest([booked_at + to_hours(1), timezone('Europe/Amsterdam', check_in_date::TIMESTAMP)])
               AS processed_at
    FROM {{valued_bookings}}
    WHERE booking_status = 'checked_out'
), proposed AS (
    SELECT booking_id, payment_type,
           concat_ws('-', 'PAY', upper(payment_type), replace(booking_reference, 'BKG-', ''))
               AS payment_reference,
           'credit_card' AS payment_method, 'captured' AS payment_status,
           try_cast(round(revenue * part, 2) AS DECIMAL(12, 2)) AS amount, processed_at
    FROM instalments
    WHERE amount > 0
)
SELECT *, CASE WHEN payment_reference NOT SIMILAR TO 'PAY-[A-Z0-9-]+' THEN 'invalid'
               WHEN payment_reference IN (SELECT payment_reference FROM payments) THEN 'skipped'
               WHEN booking_id > min(booking_id) OVER (PARTITION BY payment_reference)
                   THEN 'skipped'
               ELSE 'inserted' END AS outcome
FROM proposed
