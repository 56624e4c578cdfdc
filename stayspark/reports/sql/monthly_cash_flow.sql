SELECT property_id,
       date_trunc('month', timezone('Europe/Amsterdam', coalesce(processed_at, created_at)))::DATE
           AS month_start,
       currency_code, payment_method, count(*) AS payments,
       count_if(payment_status = 'failed')::BIGINT AS failed_payments,
       sum(if(payment_status = 'captured', amount, 0))::DECIMAL(18, 2) AS captured_amount,
       sum(if(payment_status = 'refunded', amount, 0))::DECIMAL(18, 2) AS refunded_amount,
       (captured_amount - refunded_amount)::DECIMAL(18, 2) AS net_cash
FROM payments JOIN (SELECT booking_id, property_id FROM bookings) USING (booking_id)
GROUP BY property_id, month_start, currency_code, payment_method
