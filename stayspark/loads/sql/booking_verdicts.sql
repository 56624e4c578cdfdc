WITH landed AS {{new_landing_bookings}},
claims AS (
    SELECT landing_id, room_id, check_in_date, check_out_date
    FROM landed WHERE fault IS NULL AND wants_room
    UNION ALL
    SELECT NULL, room_id, check_in_date, check_out_date FROM {{valued_bookings}} WHERE holds_room
)
SELECT *, coalesce(fault, if(wants_room AND EXISTS (
    SELECT 1 FROM claims c
    WHERE c.room_id = l.room_id AND c.landing_id IS DISTINCT FROM l.landing_id
      AND c.check_in_date < l.check_out_date AND l.check_in_date < c.check_out_date
), 'overlap', 'inserted')) AS outcome
FROM landed l
