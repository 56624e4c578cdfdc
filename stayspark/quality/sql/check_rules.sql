WITH findings(table_name, row_key, broken) AS (
    (WITH checked AS (FROM hotel_properties)
     SELECT 'hotel_properties', property_id, broken FROM {{hotel_rule_breaks}})
    UNION ALL
    SELECT 'room_types', room_type_id, ['base_nightly_rate'] FROM room_types
    WHERE base_nightly_rate < 0
    UNION ALL
    SELECT 'room_types', room_type_id, ['max_occupancy']
    FROM room_types WHERE max_occupancy NOT BETWEEN 1 AND 20
    UNION ALL
    (WITH checked AS (FROM guests) SELECT 'guests', guest_id, broken FROM {{guest_rule_breaks}})
    UNION ALL
    (WITH checked AS (FROM bookings) SELECT 'bookings', booking_id, broken
        FROM {{booking_rule_breaks}})
    UNION ALL
    (WITH checked AS (FROM payments) SELECT 'payments', payment_id, broken
        FROM {{payment_rule_breaks}})
    UNION ALL
    SELECT DISTINCT 'booking_status_log', change_seq::TEXT, ['status_history_values']
    FROM booking_status_log ANTI JOIN {{usable_log}} USING (change_seq)
    WHERE booking_status IS NOT NULL
)
SELECT table_name, unnest(broken) AS rule_name, row_key FROM findings
