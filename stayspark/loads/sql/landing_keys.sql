WITH landed(table_name, business_key, landing_id, batch_id) AS (
    SELECT 'guests', guest_reference, landing_id, batch_id FROM raw_guests
    UNION ALL SELECT 'bookings', booking_reference, landing_id, batch_id FROM raw_bookings
    UNION ALL SELECT 'payments', payment_reference, landing_id, batch_id FROM raw_payments
), stored_keys(table_name, business_key, stored_id) AS (
    SELECT 'guests', guest_reference, min(guest_id) FROM guests GROUP BY ALL
    UNION ALL SELECT 'bookings', booking_reference, min(booking_id) FROM bookings GROUP BY ALL
    UNION ALL SELECT 'payments', payment_reference, min(payment_id) FROM payments GROUP BY ALL
)
SELECT * FROM landed LEFT JOIN stored_keys USING (table_name, business_key) WHERE business_key <> ''
