WITH stored_rows AS (
    SELECT 'hotel_properties' AS table_name, property_id AS row_id, created_at, is_active,
           NULL::DECIMAL(12, 2) AS base_nightly_rate
    FROM hotel_properties
    UNION ALL SELECT 'rooms', room_id, created_at, is_active, NULL FROM rooms
    UNION ALL SELECT 'room_types', room_type_id, created_at, NULL, base_nightly_rate FROM room_types
), texts AS (
    SELECT *, new_value AS text FROM {{update_assignments}}
    WHERE column_name = if(table_name = 'room_types', 'base_nightly_rate', 'is_active')
), assigned AS (
    SELECT table_name, row_id, greatest(issued_at, created_at) AS valid_from, issued_at, update_id,
           if(column_name = 'is_active', text = '' OR as_boolean, NULL) AS is_active,
           if(column_name = 'is_active', NULL, as_money) AS base_nightly_rate
    FROM texts JOIN {{readings_of_texts}} USING (text) JOIN stored_rows USING (table_name, row_id)
), moments AS (
    FROM (FROM assigned WHERE is_active IS NOT NULL OR base_nightly_rate >= 0
          UNION ALL BY NAME SELECT *, created_at AS valid_from FROM stored_rows)
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id, valid_from
                               ORDER BY issued_at DESC NULLS LAST, update_id DESC) = 1
), starts AS (
    FROM moments
    QUALIFY concat(is_active, base_nightly_rate) IS DISTINCT FROM
        lag(concat(is_active, base_nightly_rate))
            OVER (PARTITION BY table_name, row_id ORDER BY valid_from)
)
SELECT table_name, row_id, valid_from,
       lead(valid_from) OVER (PARTITION BY table_name, row_id ORDER BY valid_from) AS valid_to,
       is_active, base_nightly_rate
FROM starts
