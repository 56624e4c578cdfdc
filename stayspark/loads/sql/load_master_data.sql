SELECT table_name, property_code, room_type_code, room_number, base_nightly_rate, landing_id
FROM {{new_master_data}}
