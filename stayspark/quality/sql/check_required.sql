WITH cells AS (
    SELECT 'raw_guests' AS table_name, NULL AS kind, landing_id, column_name, text
    FROM raw_guests UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        guest_reference, first_name, last_name, marketing_consent))
    UNION ALL
    SELECT 'raw_bookings', NULL, landing_id, column_name, text
    FROM raw_bookings UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        booking_reference, property_code, room_number, guest_reference, booked_at, check_in_date,
        check_out_date, booking_status, booking_channel, adults_count, children_count,
        currency_code, agreed_nightly_rate))
    UNION ALL
    SELECT 'raw_payments', NULL, landing_id, column_name, text
    FROM raw_payments UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        payment_reference, booking_reference, payment_type, payment_method, payment_status, amount,
        currency_code))
    UNION ALL
    SELECT 'raw_catalog', kind, landing_id, column_name, text
    FROM (SELECT *, record_kind AS kind FROM raw_catalog)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        record_kind, property_code, property_name, city, country_code, timezone_name, currency_code,
        room_type_code, room_type_name, base_nightly_rate, max_occupancy))
    WHERE column_name IN ('record_kind', 'property_code') OR kind = if(
        column_name IN ('room_type_code', 'room_type_name', 'base_nightly_rate', 'max_occupancy'),
        'room_type', 'property')
)
SELECT table_name, landing_id, column_name
FROM cells
WHERE text IS NULL OR text = '' AND column_name NOT IN (
    'marketing_consent', 'booked_at', 'adults_count', 'children_count', 'currency_code',
    'timezone_name')
