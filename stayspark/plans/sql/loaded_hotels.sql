FROM hotel_properties UNION ALL BY NAME
SELECT property_id, property_code, property_name, city, country_code, true AS is_active
FROM {{new_master_data}} WHERE table_name = 'hotel_properties'
