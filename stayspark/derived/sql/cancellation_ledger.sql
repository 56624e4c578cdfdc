WITH cancelled AS (
    SELECT *, replace(booking_reference, 'BKG-', '') AS number
    FROM {{valued_bookings}}
    WHERE booking_status = 'cancelled' AND regexp_full_match(number, '[A-Z0-9-]*')
), new_deposits AS (
    SELECT 'PAY-DEPOSIT-' || number AS payment_reference, booking_id, 'deposit' AS payment_type,
           'captured' AS payment_status,
           try_cast(round(revenue * 0.25, 2) AS DECIMAL(12, 2)) AS amount,
           booked_at + to_hours(1) AS processed_at, NULL::TEXT AS related_payment_reference
    FROM cancelled
    WHERE amount > 0 AND 'PAY-DEPOSIT-' || number NOT IN (SELECT payment_reference FROM payments)
    QUALIFY booking_id = min(booking_id) OVER (PARTITION BY number)
), first_deposits AS (
    SELECT booking_id, amount, payment_reference AS deposit_reference
    FROM (FROM payments UNION ALL BY NAME FROM new_deposits)
    WHERE payment_type = 'deposit' AND payment_status = 'captured'
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY payment_reference, payment_id) = 1
)
SELECT * FROM new_deposits
UNION ALL
SELECT 'PAY-REFUND-' || number, booking_id, 'refund', 'refunded', amount,
       cancelled_at + to_hours(1), deposit_reference
FROM cancelled JOIN first_deposits USING (booking_id)
WHERE amount > 0 AND 'PAY-REFUND-' || number NOT IN (SELECT payment_reference FROM payments)
QUALIFY booking_id = min(booking_id) OVER (PARTITION BY number)
