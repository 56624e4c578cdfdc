WITH RECURSIVE queue AS (
    SELECT room_id, row_number() OVER (PARTITION BY room_id ORDER BY booked_at, booking_id) AS turn,
           {'id': booking_id, 'arrives': check_in_date, 'leaves': check_out_date} AS stay
    FROM {{valued_bookings}}
    WHERE holds_room
), decided AS (
    SELECT room_id, turn, stay, NULL::TEXT AS blocked_by, [stay] AS winners FROM queue
    WHERE turn = 1
    UNION ALL
    SELECT room_id, turn, stay, blocker, if(blocker IS NULL, list_append(winners, stay), winners)
    FROM (
        SELECT q.*, d.winners,
               list_filter(d.winners, lambda w: w.arrives < q.stay.leaves
                                                AND q.stay.arrives < w.leaves)[1].id AS blocker
        FROM decided d JOIN queue q ON q.room_id = d.room_id AND q.turn = d.turn + 1
    )
)
SELECT stay.id AS booking_id, room_id, blocked_by IS NULL AS admitted, blocked_by FROM decided
