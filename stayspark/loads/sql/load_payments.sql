WITH verdicts AS {{payment_verdicts}}
SELECT v.landing_id, v.outcome, i.payment_reference, i.booking_id, i.amount, i.currency_code,
       i.processed_at
FROM verdicts v LEFT JOIN verdicts i ON i.landing_id = v.landing_id AND i.outcome = 'inserted'
