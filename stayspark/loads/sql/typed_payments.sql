WITH checked AS {{read_payments}},
single_bookings AS (
    SELECT booking_reference, min(booking_id) AS booking_id
    FROM bookings GROUP BY ALL HAVING count(*) = 1
)
SELECT *,
       CASE WHEN booking_id IS NULL THEN 'unresolved'
            WHEN is_unreadable OR len(broken) > 0 OR amount IS NULL
                 OR payment_reference || payment_type || payment_method || payment_status
                    || currency_code IS NULL THEN 'invalid' END AS fault,
       if(related_payment_reference IN (
              SELECT payment_reference FROM payments GROUP BY ALL HAVING count(*) = 1),
          NULL, related_payment_reference) AS open_link
FROM {{payment_rule_breaks}} LEFT JOIN single_bookings USING (booking_reference)
