WITH sorted AS (
    SELECT booking_channel, booking_status, list(lead_time_days ORDER BY lead_time_days) AS days
    FROM bookings JOIN {{booking_lead_time}} USING (booking_id)
    GROUP BY ALL
)
SELECT booking_channel, booking_status, percentile, len(days) AS bookings,
       days[ceil(percentile * len(days) / 100)::INT] AS lead_time_days
FROM (SELECT *, unnest([10, 25, 50, 75, 90, 99]) AS percentile FROM sorted)
