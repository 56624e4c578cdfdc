SELECT *,
       (check_out_date - check_in_date) * agreed_nightly_rate::DECIMAL(24, 2) AS revenue,
       booking_status NOT IN ('cancelled', 'no_show')
           AND check_out_date > check_in_date AS holds_room
FROM bookings
