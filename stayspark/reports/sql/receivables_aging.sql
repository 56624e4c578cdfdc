WITH movements AS (
    SELECT booking_id, currency_code, if(payment_status = 'captured', amount, -amount) AS amount
    FROM payments
    WHERE payment_status IN ('captured', 'refunded')
      AND coalesce(processed_at, created_at) < TIMESTAMPTZ '2026-01-16 00:00:00+01'
), debts AS (
    SELECT property_id, currency_code, DATE '2026-01-15' - check_out_date AS days,
           revenue - (SELECT coalesce(sum(amount), 0) FROM movements m
                      WHERE m.booking_id = b.booking_id AND m.currency_code = b.currency_code)
               AS owed,
           (SELECT count(*) FROM movements m
            WHERE m.booking_id = b.booking_id AND m.currency_code <> b.currency_code) AS elsewhere
    FROM {{valued_bookings}} b
    WHERE booking_status = 'checked_out' AND days >= 0
)
SELECT property_id, currency_code,
       CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            WHEN days <= 365 THEN '91-365' ELSE '366+' END AS days_overdue,
       count(*) AS open_bookings, sum(owed)::DECIMAL(18, 2) AS open_amount,
       max(owed)::DECIMAL(18, 2) AS largest_amount,
       sum(elsewhere)::BIGINT AS other_currency_payments
FROM debts
WHERE owed > 0
GROUP BY ALL
