SELECT * FROM {{usable_log}}
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_seq DESC) = 1
