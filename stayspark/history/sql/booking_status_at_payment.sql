WITH instants AS (
    SELECT * FROM {{usable_log}}
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY booking_id, changed_at)
)
SELECT payment_id, p.booking_id, booking_status AS status_at_payment, change_seq,
       coalesce(booking_status = 'cancelled' AND payment_status = 'captured'
                AND payment_type IN ('deposit', 'balance'), false) AS charged_while_cancelled
FROM payments p
ASOF LEFT JOIN instants i ON i.booking_id = p.booking_id AND p.processed_at >= i.changed_at
