WITH placed AS (
    SELECT guest_id, check_in_date, unnest([property_id, 'ALL']) AS property_id
    FROM bookings
    WHERE booking_status = 'checked_out'
), dated AS (
    SELECT *, unnest([strftime(check_in_date, '%Y-%m'), strftime(check_in_date, '%Y'), 'ALL'])
               AS period
    FROM placed
)
SELECT property_id, period, count(*) AS completed_stays, count(DISTINCT guest_id) AS guests
FROM dated
GROUP BY ALL
