SELECT booking_id,
       CASE WHEN l.booking_status IS NULL THEN 'no_log'
            WHEN b.booking_status IS NULL THEN 'unknown_booking'
            WHEN l.booking_status <> b.booking_status THEN 'status_differs' END AS problem,
       b.booking_status AS stored_status, l.booking_status AS logged_status,
       l.changed_at AS last_changed_at
FROM bookings b FULL JOIN {{last_log_rows}} l USING (booking_id)
WHERE problem IS NOT NULL
