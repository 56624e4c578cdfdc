WITH refunds AS (
    SELECT *, if(related_payment_id IS NULL, NULL,
                 sum(amount) OVER (PARTITION BY related_payment_id))::DECIMAL(18, 2)
                     AS refunded_total
    FROM payments
    WHERE payment_type = 'refund' AND payment_status = 'refunded'
)
SELECT r.payment_id, r.booking_id,
       CASE WHEN r.related_payment_id IS NULL THEN 'unlinked'
            WHEN c.payment_id IS NULL THEN 'unknown_charge'
            WHEN c.booking_id <> r.booking_id THEN 'other_booking'
            WHEN c.payment_status <> 'captured' THEN 'not_captured'
            WHEN c.currency_code <> r.currency_code THEN 'other_currency'
            WHEN r.refunded_total > c.amount THEN 'over_refunded' END AS problem,
       r.amount, c.amount AS charge_amount, r.refunded_total
FROM refunds r LEFT JOIN payments c ON c.payment_id = r.related_payment_id
WHERE problem IS NOT NULL
