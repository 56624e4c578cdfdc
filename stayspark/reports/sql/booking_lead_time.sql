SELECT booking_id,
       timezone('Europe/Amsterdam', booked_at)::DATE AS booked_date,
       (check_in_date - booked_date)::INT AS lead_time_days,
       CASE WHEN lead_time_days <= 7 THEN '0-7 days'
            WHEN lead_time_days <= 30 THEN '8-30 days'
            WHEN lead_time_days <= 60 THEN '31-60 days'
            ELSE '61+ days' END AS lead_time_cohort
FROM bookings
