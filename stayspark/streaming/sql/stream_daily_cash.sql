WITH counted AS (
    SELECT * FROM {{read_payments}}
    WHERE payment_reference IS NOT NULL AND payment_status IN ('captured', 'refunded')
      AND amount > 0 AND processed_at IS NOT NULL AND regexp_full_match(currency_code, '[A-Z]{3}')
    QUALIFY landing_id = min(landing_id) OVER (PARTITION BY payment_reference)
)
SELECT timezone('Europe/Amsterdam', processed_at)::DATE AS cash_date, currency_code,
       count(*) AS payments,
       sum(if(payment_status = 'captured', amount, 0))::DECIMAL(18, 2) AS captured_amount,
       sum(if(payment_status = 'refunded', amount, 0))::DECIMAL(18, 2) AS refunded_amount,
       (captured_amount - refunded_amount)::DECIMAL(18, 2) AS net_cash
FROM counted
GROUP BY cash_date, currency_code
