SELECT change_seq, booking_id,
       lag(booking_status) OVER (PARTITION BY booking_id ORDER BY changed_at, change_seq)
           AS previous_status,
       booking_status AS new_status, changed_at, 'system' AS change_source
FROM {{usable_log}}
QUALIFY previous_status IS DISTINCT FROM new_status
