WITH texts AS (SELECT unnest([amount, processed_at]) AS text FROM raw_payments),
readings AS {{readings_of_texts}}
SELECT landing_id, batch_id,
       nullif(COLUMNS(['payment_reference', 'booking_reference', 'payment_type', 'payment_method',
                       'payment_status', 'related_payment_reference']), '') AS '\0',
       paid.as_money AS amount,
       if(r.currency_code = '', 'EUR', r.currency_code) AS currency_code,
       processed.as_instant AS processed_at,
       coalesce(r.processed_at <> '' AND processed.as_instant IS NULL, false) AS is_unreadable
FROM raw_payments r
LEFT JOIN readings paid ON paid.text = r.amount
LEFT JOIN readings processed ON processed.text = r.processed_at
