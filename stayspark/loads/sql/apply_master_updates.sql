WITH checked AS (FROM hotel_properties),
stored_rows AS (
    SELECT 'hotel_properties' AS table_name, property_id AS row_id, is_active,
           NULL::DECIMAL(12, 2) AS base_nightly_rate, created_at, updated_at,
           len(broken) = 0 AS is_sound
    FROM {{hotel_rule_breaks}}
    UNION ALL
    SELECT 'rooms', room_id, is_active, NULL, created_at, updated_at, true FROM rooms
    UNION ALL
    SELECT 'room_types', room_type_id, NULL, base_nightly_rate, created_at, updated_at,
           max_occupancy BETWEEN 1 AND 20
    FROM room_types
), proposed AS (
    SELECT *,
           CASE WHEN table_name = 'room_types' OR won['is_active'] IS NULL THEN is_active
                WHEN won['is_active'].text = '' THEN true
                ELSE won['is_active'].as_boolean END AS new_active,
           if(table_name <> 'room_types' OR won['base_nightly_rate'] IS NULL, base_nightly_rate,
              won['base_nightly_rate'].as_money) AS new_rate,
           CASE WHEN issued_at IS NULL THEN 'untouched'
                WHEN is_sound AND (new_active IS NOT NULL OR new_rate >= 0) THEN 'updated'
                ELSE 'invalid' END AS outcome
    FROM stored_rows LEFT JOIN {{winning_assignments}} USING (table_name, row_id)
)
SELECT table_name, row_id, outcome, if(outcome = 'updated', new_active, is_active) AS is_active,
       if(outcome = 'updated', new_rate, base_nightly_rate) AS base_nightly_rate, created_at,
       if(outcome = 'updated', issued_at, updated_at) AS updated_at
FROM proposed
