WITH texts AS (SELECT unnest([base_nightly_rate, max_occupancy]) AS text FROM raw_catalog),
readings AS {{readings_of_texts}},
checked AS (
    SELECT * REPLACE (if(currency_code = '', 'EUR', currency_code) AS currency_code)
    FROM raw_catalog ANTI JOIN hotel_properties USING (property_code)
    WHERE record_kind = 'property' AND property_name <> '' AND city <> ''
      AND property_code || country_code || timezone_name || currency_code IS NOT NULL
), new_hotels AS (
    SELECT 'hotel_properties' AS table_name, 'new ' || landing_id AS property_id, property_code,
           property_name, city, country_code, landing_id
    FROM {{hotel_rule_breaks}}
    WHERE len(broken) = 0
    QUALIFY landing_id = min(landing_id) OVER (PARTITION BY property_code)
), hotels AS (
    SELECT property_id, property_code FROM hotel_properties
    UNION ALL
    SELECT property_id, property_code FROM new_hotels
), new_types AS (
    SELECT 'room_types' AS table_name, 'new ' || landing_id AS room_type_id, property_id,
           property_code, room_type_code, room_type_name, rate.as_money AS base_nightly_rate,
           landing_id
    FROM raw_catalog r
    JOIN (FROM hotels QUALIFY count(*) OVER (PARTITION BY property_code) = 1) USING (property_code)
    JOIN readings rate ON rate.text = r.base_nightly_rate AND rate.as_money >= 0
    JOIN readings beds ON beds.text = r.max_occupancy AND beds.as_smallint BETWEEN 1 AND 20
    ANTI JOIN room_types USING (property_id, room_type_code)
    WHERE record_kind = 'room_type' AND property_code <> '' AND room_type_code <> ''
      AND room_type_name <> ''
    QUALIFY landing_id = min(landing_id) OVER (PARTITION BY property_id, room_type_code)
), planned_rooms AS (
    SELECT 'rooms' AS table_name, property_id, property_code, room_type_id, room_type_code,
           (100 + row_number() OVER (PARTITION BY property_id ORDER BY room_type_code,
               room_type_id))
               ::TEXT AS room_number
    FROM (SELECT property_id, room_type_id, room_type_code, unnest(range(12))
          FROM (FROM room_types UNION ALL BY NAME FROM new_types))
    JOIN hotels USING (property_id)
)
FROM new_hotels
UNION ALL BY NAME FROM new_types
UNION ALL BY NAME FROM planned_rooms ANTI JOIN rooms USING (property_id, room_number)
