SELECT property_id, (100 + row_number() OVER hotel)::TEXT AS room_number, room_type_id,
       ceil(row_number() OVER hotel / 10)::SMALLINT AS floor_number
FROM (SELECT *, unnest(range(12)) AS copy FROM room_types)
WINDOW hotel AS (PARTITION BY property_id ORDER BY room_type_code, room_type_id, copy)
