WITH in_time AS (
    SELECT * FROM {{usable_log}}
    QUALIFY (changed_at, change_seq) = max((changed_at, change_seq)) OVER (
        PARTITION BY booking_id ORDER BY received_at, change_seq)
)
SELECT * FROM (WITH booking_status_log AS (FROM in_time) FROM {{status_history}})
