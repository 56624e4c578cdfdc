SELECT property_id, count(*) AS total_rooms, sum(is_active::INT)::BIGINT AS available_room_nights
FROM rooms
GROUP BY ALL
