WITH texts AS (SELECT *, new_value AS text FROM {{update_assignments}}
    WHERE table_name = 'payments'),
assigned AS (FROM texts LEFT JOIN {{readings_of_texts}} USING (text)),
rejected AS (
    SELECT update_id FROM assigned
    WHERE column_name = 'processed_at' AND text <> '' AND as_instant IS NULL
       OR column_name = 'payment_status' AND coalesce(text, '') NOT IN (
           'pending', 'authorized', 'captured', 'failed', 'refunded', 'voided')
), winners AS (
    FROM assigned ANTI JOIN rejected USING (update_id)
    QUALIFY row_number() OVER (
        PARTITION BY row_id, column_name ORDER BY issued_at DESC, update_id DESC) = 1
), counts AS (
    SELECT row_id, max(if(is_rejected, NULL, issued_at)) AS last_issued_at,
           count_if(NOT is_rejected) AS accepted, count_if(is_rejected) AS refused
    FROM (SELECT DISTINCT update_id, row_id, issued_at, update_id IN (FROM rejected) AS is_rejected
          FROM row_updates WHERE table_name = 'payments')
    GROUP BY ALL
)
SELECT payment_id, coalesce(status.text, payment_status) AS payment_status,
       if(moment.row_id IS NULL, processed_at, moment.as_instant) AS processed_at,
       coalesce(last_issued_at, updated_at) AS updated_at,
       coalesce(accepted, 0)::BIGINT AS accepted_updates,
       coalesce(refused, 0)::BIGINT AS rejected_updates
FROM payments
LEFT JOIN counts ON counts.row_id = payment_id
LEFT JOIN winners status ON status.row_id = payment_id AND status.column_name = 'payment_status'
LEFT JOIN winners moment ON moment.row_id = payment_id AND moment.column_name = 'processed_at'
