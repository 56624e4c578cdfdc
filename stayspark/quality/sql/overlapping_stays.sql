WITH held AS (SELECT * FROM {{booked_nights}} WHERE booking_status NOT IN ('cancelled', 'no_show'))
SELECT a.booking_id AS booking_id_a, b.booking_id AS booking_id_b, room_id,
       min(date_day) AS overlap_start, count(*)::INT AS overlap_nights
FROM held a JOIN held b USING (room_id, date_day)
WHERE a.booking_id < b.booking_id
GROUP BY ALL
