WITH free AS (
    SELECT room_id,
           unnest(range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY))::DATE AS date_day
    FROM rooms WHERE is_active
    EXCEPT
    SELECT room_id, date_day FROM {{booked_nights}}
    WHERE booking_status NOT IN ('cancelled', 'no_show')
), runs AS (
    SELECT *, date_day - (row_number() OVER (PARTITION BY room_id ORDER BY date_day))::INT AS run
    FROM free
)
SELECT room_id, min(date_day) AS free_from, max(date_day) + 1 AS free_until,
       count(*)::INT AS free_nights, property_id
FROM runs JOIN rooms USING (room_id)
GROUP BY room_id, property_id, run
