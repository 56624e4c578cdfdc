SELECT booking_channel, lead_time_cohort, count(*) AS total_bookings,
       count_if(booking_status = 'cancelled')::BIGINT AS cancelled_bookings,
       (100 * cancelled_bookings / total_bookings)::DECIMAL(30, 9)::DECIMAL(18, 2)
           AS cancellation_rate_pct,
       avg(lead_time_days)::DECIMAL(30, 9)::DECIMAL(18, 1) AS avg_lead_time_days
FROM bookings JOIN {{booking_lead_time}} USING (booking_id)
GROUP BY booking_channel, lead_time_cohort
ORDER BY booking_channel, min(lead_time_days)
