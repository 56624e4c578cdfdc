SELECT DISTINCT * FROM booking_status_log
WHERE booking_status IN ('pending', 'confirmed', 'checked_in', 'checked_out', 'cancelled',
    'no_show')
