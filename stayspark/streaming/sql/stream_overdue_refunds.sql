WITH cancellations AS (
    SELECT change_seq, booking_id, changed_at AS cancelled_at, changed_at + to_hours(168) AS due_at
    FROM {{usable_log}}
    WHERE booking_status = 'cancelled'
)
SELECT * FROM cancellations c
WHERE due_at <= (SELECT max(changed_at) FROM booking_status_log)
  AND NOT EXISTS (
      SELECT 1 FROM payments p
      WHERE p.booking_id = c.booking_id AND payment_type = 'refund' AND payment_status = 'refunded'
        AND processed_at <= due_at)
  AND NOT EXISTS (
      SELECT 1 FROM booking_status_log l
      WHERE l.booking_id = c.booking_id
        AND booking_status IN ('pending', 'confirmed', 'checked_in', 'checked_out')
        AND (l.changed_at, l.change_seq) > (c.cancelled_at, c.change_seq)
            AND l.changed_at <= due_at)
