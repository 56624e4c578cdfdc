-- Each inner WITH shadows stored tables by their loaded versions for the statements inside it.
WITH all_hotels AS {{loaded_hotels}}, all_types AS {{loaded_room_types}},
all_rooms AS {{loaded_rooms}}, all_guests AS {{loaded_guests}},
all_bookings AS (
    WITH hotel_properties AS (FROM all_hotels), rooms AS (FROM all_rooms),
         guests AS (FROM all_guests)
    FROM {{loaded_bookings}}
), all_payments AS (
    WITH bookings AS (FROM all_bookings) FROM {{loaded_payments}}
), controls(layer, table_name, row_count, control_total) AS (
    WITH hotel_properties AS (FROM all_hotels), room_types AS (FROM all_types),
         rooms AS (FROM all_rooms), guests AS (FROM all_guests), bookings AS (FROM all_bookings),
         payments AS (FROM all_payments)
    SELECT 'core', 'hotel_properties', count(*), NULL FROM hotel_properties
    UNION ALL SELECT 'core', 'room_types', count(*), NULL FROM room_types
    UNION ALL SELECT 'core', 'rooms', count(*), NULL FROM rooms
    UNION ALL SELECT 'core', 'guests', count(*), NULL FROM guests
    UNION ALL SELECT 'core', 'bookings', count(*), sum(agreed_nightly_rate) FROM bookings
    UNION ALL SELECT 'core', 'payments', count(*), sum(amount) FROM payments
    UNION ALL SELECT 'analytics', 'date_dimension', count(*), NULL FROM {{date_dimension}}
    UNION ALL SELECT 'analytics', 'daily_property_performance', count(*), sum(revenue)
              FROM {{hotel_days}}
    UNION ALL SELECT 'analytics', 'monthly_revenue_occupancy', count(*), NULL
              FROM {{monthly_revenue_occupancy}}
    UNION ALL SELECT 'analytics', 'cancellation_by_lead_time', count(*), NULL
              FROM {{cancellation_by_lead_time}}
    UNION ALL SELECT 'analytics', 'guest_segments', count(*), NULL FROM {{guest_segments}}
    UNION ALL SELECT 'analytics', 'room_type_channel_performance', count(*), NULL
              FROM {{room_type_channel_performance}}
    UNION ALL SELECT 'analytics', 'executive_snapshot', count(*), sum(gross_room_revenue)
              FROM {{executive_snapshot}}
    UNION ALL SELECT 'audit', 'quality_report', count(*), sum(failed_rows)::BIGINT
              FROM {{quality_report}}
)
SELECT * REPLACE (control_total::DECIMAL(18, 2) AS control_total) FROM controls
