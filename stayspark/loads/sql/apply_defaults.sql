SELECT landing_id, booking_reference, booked_at, check_in_date, check_out_date, adults_count,
       children_count, currency_code, agreed_nightly_rate, cancelled_at, unreadable_columns
FROM {{typed_bookings}}
