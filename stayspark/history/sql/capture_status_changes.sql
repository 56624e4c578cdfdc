WITH statuses AS (
    SELECT unnest(['pending', 'confirmed', 'checked_in', 'checked_out', 'cancelled', 'no_show'])
), status_updates AS (
    SELECT * FROM {{update_assignments}}
    WHERE table_name = 'bookings' AND column_name = 'booking_status'
        AND new_value IN (FROM statuses)
)
SELECT 'update' AS operation, update_id AS source_id, booking_reference,
       coalesce(lag(new_value) OVER (PARTITION BY row_id ORDER BY issued_at, update_id),
                booking_status) AS previous_status,
       new_value AS new_status, issued_at AS changed_at, 'system' AS change_source
FROM status_updates JOIN bookings ON booking_id = row_id
QUALIFY previous_status <> new_status
UNION ALL
SELECT 'insert', landing_id, booking_reference, NULL, booking_status, landed_at, 'system'
FROM raw_bookings ANTI JOIN bookings USING (booking_reference)
WHERE booking_reference <> '' AND booking_status IN (FROM statuses)
QUALIFY landing_id = min(landing_id) OVER (PARTITION BY booking_reference)
