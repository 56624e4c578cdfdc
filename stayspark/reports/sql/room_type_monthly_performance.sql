WITH room_days AS (
    SELECT room_id, 0 AS revenue, 0 AS occupied, is_active::INT AS available,
           unnest(range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS date_day
    FROM rooms
    UNION ALL
    SELECT room_id, agreed_nightly_rate, 1, 0, date_day
    FROM {{booked_nights}}
    WHERE booking_status = 'checked_out' AND year(date_day) BETWEEN 2023 AND 2025
), cells AS (
    SELECT room_type_id, date_trunc('month', date_day)::DATE AS month_start, room_types.property_id,
           room_type_name, revenue, occupied, available
    FROM room_days JOIN rooms USING (room_id) JOIN room_types USING (room_type_id)
)
SELECT * FROM {{performance_of_cells}}
