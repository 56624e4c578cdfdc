FROM room_types UNION ALL BY NAME
SELECT room_type_id, property_id, room_type_code, room_type_name
FROM {{new_master_data}} WHERE table_name = 'room_types'
