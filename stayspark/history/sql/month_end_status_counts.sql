WITH seen AS (
    SELECT *, unnest(range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM {{usable_log}}
), standing AS (
    SELECT * FROM seen
    WHERE epoch_us(changed_at) < epoch_us(month_start + INTERVAL 1 MONTH)
    QUALIFY row_number() OVER (
        PARTITION BY booking_id, month_start ORDER BY changed_at DESC, change_seq DESC) = 1
)
SELECT month_start, property_id, standing.booking_status, count(*) AS bookings,
       sum(revenue)::DECIMAL(18, 2) AS booked_value
FROM standing JOIN {{valued_bookings}} USING (booking_id)
GROUP BY ALL
