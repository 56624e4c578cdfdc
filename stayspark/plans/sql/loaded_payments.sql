FROM payments UNION ALL BY NAME
SELECT payment_reference, booking_id, payment_type, payment_status, amount
FROM {{payment_verdicts}} WHERE outcome = 'inserted'
