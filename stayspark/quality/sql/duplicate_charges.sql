SELECT payment_id, booking_id, amount, lag(payment_id) OVER same_charge AS earlier_payment_id,
       (epoch_us(processed_at) - lag(epoch_us(processed_at)) OVER same_charge) // 1000000
           AS gap_seconds
FROM payments
WHERE payment_status = 'captured' AND payment_type IN ('deposit', 'balance')
  AND processed_at IS NOT NULL
WINDOW same_charge AS (
    PARTITION BY booking_id, payment_type, currency_code, amount ORDER BY processed_at, payment_id)
QUALIFY epoch_us(processed_at) - lag(epoch_us(processed_at)) OVER same_charge <= 600000000
