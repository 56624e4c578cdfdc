WITH RECURSIVE charges AS (FROM payments WHERE payment_type <> 'refund'),
attempts AS (
    SELECT payment_id AS first_id, payment_id, booking_id, payment_status FROM charges c
    WHERE NOT EXISTS (
        FROM charges p WHERE p.payment_id = c.related_payment_id AND p.booking_id = c.booking_id)
    UNION ALL
    SELECT a.first_id, c.payment_id, c.booking_id, c.payment_status
    FROM attempts a
    JOIN charges c ON c.related_payment_id = a.payment_id AND c.booking_id = a.booking_id
), chains AS (
    SELECT first_id AS payment_id, count_if(payment_status = 'failed') AS failures,
           bool_or(payment_status = 'captured') AS is_recovered
    FROM attempts
    GROUP BY first_id
)
SELECT provider_name, payment_method, currency_code, count(*) AS first_attempts,
       count_if(payment_status = 'failed')::BIGINT AS failed_first_attempts,
       count_if(payment_status = 'failed' AND is_recovered)::BIGINT AS recovered,
       sum(if(payment_status = 'failed', failures - 1, 0))::BIGINT AS failed_retries,
       sum(if(payment_status = 'failed' AND NOT is_recovered, amount, 0))::DECIMAL(18, 2)
           AS unrecovered_amount,
       (100 * failed_first_attempts / first_attempts)::DECIMAL(30, 9)::DECIMAL(18, 2)
           AS failure_rate_pct,
       (100 * recovered / nullif(failed_first_attempts, 0))::DECIMAL(30, 9)::DECIMAL(18, 2)
           AS recovery_rate_pct
FROM payments JOIN chains USING (payment_id)
GROUP BY provider_name, payment_method, currency_code
