FROM rooms UNION ALL BY NAME
SELECT property_id || ' ' || room_number AS room_id, property_id, room_type_id, room_number,
       true AS is_active
FROM {{new_master_data}} WHERE table_name = 'rooms'
