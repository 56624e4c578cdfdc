SELECT *, unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY))::DATE AS date_day
FROM bookings
WHERE check_out_date > check_in_date
