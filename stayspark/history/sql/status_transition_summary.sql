WITH timed AS (
    SELECT *, (epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER (
        PARTITION BY booking_id ORDER BY changed_at, change_seq)) / 3600e6 AS elapsed
    FROM {{status_history}}
)
SELECT booking_channel, previous_status, new_status, count(*) AS transitions,
       count(DISTINCT booking_id) AS bookings,
       (100 * count(*) / sum(count(*)) OVER (PARTITION BY booking_channel, previous_status))
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS share_pct,
       avg(elapsed) AS avg_hours, max(elapsed) AS max_hours
FROM timed JOIN bookings USING (booking_id)
WHERE previous_status IS NOT NULL
GROUP BY booking_channel, previous_status, new_status
