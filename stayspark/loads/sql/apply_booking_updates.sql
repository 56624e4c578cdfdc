WITH checked AS (
    SELECT * REPLACE (
        if(won['booking_status'] IS NULL, booking_status, won['booking_status'].text)
            AS booking_status,
        if(won['check_in_date'] IS NULL, check_in_date, won['check_in_date'].as_date)
            AS check_in_date,
        if(won['check_out_date'] IS NULL, check_out_date, won['check_out_date'].as_date)
            AS check_out_date,
        if(won['agreed_nightly_rate'] IS NULL, agreed_nightly_rate,
           won['agreed_nightly_rate'].as_money) AS agreed_nightly_rate,
        if(won['cancelled_at'] IS NULL, cancelled_at, won['cancelled_at'].as_instant)
            AS cancelled_at,
        issued_at AS updated_at)
    FROM bookings JOIN {{winning_assignments}} ON table_name = 'bookings' AND row_id = booking_id
), valid AS (
    SELECT * FROM {{booking_rule_breaks}}
    WHERE len(broken) = 0 AND booking_status IS NOT NULL
      AND (check_out_date - check_in_date) * agreed_nightly_rate::DECIMAL(24, 2) < 10000000000
      AND (cancelled_at IS NOT NULL OR coalesce(won['cancelled_at'].text, '') = '')
), claims AS (
    SELECT * FROM (FROM bookings UNION ALL BY NAME FROM valid)
    WHERE booking_status NOT IN ('cancelled', 'no_show') AND check_out_date > check_in_date
), updated AS (
    SELECT *, 'updated' AS outcome FROM valid v
    WHERE booking_status IN ('cancelled', 'no_show') OR NOT EXISTS (
        SELECT 1 FROM claims c
        WHERE c.room_id = v.room_id AND c.booking_id <> v.booking_id
          AND c.check_in_date < v.check_out_date AND v.check_in_date < c.check_out_date)
), kept AS (
    SELECT *, CASE WHEN booking_id IN (SELECT booking_id FROM valid) THEN 'overlap'
                   WHEN booking_id IN (SELECT booking_id FROM checked) THEN 'invalid'
                   ELSE 'untouched' END AS outcome
    FROM bookings ANTI JOIN updated USING (booking_id)
)
SELECT booking_id, outcome, booking_status, check_in_date, check_out_date, agreed_nightly_rate,
       cancelled_at, (check_out_date - check_in_date)::INT AS stay_nights, updated_at
FROM (FROM updated UNION ALL BY NAME FROM kept)
