WITH landed AS {{new_landing_bookings}},
still_free AS (
    SELECT landing_id::TEXT AS booking_id, landing_id AS booked_at, room_id, check_in_date,
           check_out_date, booking_status, agreed_nightly_rate
    FROM landed l
    WHERE fault IS NULL AND NOT EXISTS (
        SELECT 1 FROM {{valued_bookings}} b
        WHERE b.holds_room AND b.room_id = l.room_id
          AND b.check_in_date < l.check_out_date AND l.check_in_date < b.check_out_date)
), winners AS (
    WITH bookings AS (FROM still_free)
    SELECT booking_id::BIGINT FROM {{first_come_stay_admission}} WHERE admitted
), verdicts AS (
    SELECT *, coalesce(fault,
               if(wants_room AND landing_id NOT IN (FROM winners), 'overlap', 'inserted'))
                  AS outcome
    FROM landed
)
SELECT v.landing_id, v.outcome, i.booking_reference, i.room_id, i.room_revenue_amount
FROM verdicts v LEFT JOIN verdicts i ON i.landing_id = v.landing_id AND i.outcome = 'inserted'
