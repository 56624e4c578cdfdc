SELECT booking_id, (check_out_date - check_in_date)::INT AS stay_nights,
       try_cast(revenue AS DECIMAL(12, 2)) AS room_revenue_amount, currency_code
FROM {{valued_bookings}}
