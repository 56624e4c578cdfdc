SELECT property_id, date_day,
       coalesce(any_value(available_room_nights), 0) AS available_room_nights,
       count(*) AS booked_room_nights,
       count(*) - coalesce(any_value(available_room_nights), 0) AS rooms_short
FROM {{booked_nights}} LEFT JOIN {{property_inventory}} USING (property_id)
WHERE booking_status NOT IN ('cancelled', 'no_show')
GROUP BY property_id, date_day
HAVING rooms_short > 0
