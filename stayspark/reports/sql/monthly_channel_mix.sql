WITH channels AS (
    SELECT property_id, date_trunc('month', date_day)::DATE AS month_start, booking_channel,
           count(*) AS room_nights, sum(agreed_nightly_rate)::DECIMAL(18, 2) AS room_revenue
    FROM {{booked_nights}}
    WHERE booking_status = 'checked_out' AND year(date_day) BETWEEN 2023 AND 2025
    GROUP BY ALL
)
SELECT *, (room_revenue / room_nights)::DECIMAL(30, 9)::DECIMAL(18, 2) AS adr,
       (100 * room_revenue / nullif(sum(room_revenue) OVER hotel_month, 0))
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS revenue_share_pct,
       (rank() OVER (hotel_month ORDER BY room_revenue DESC))::INT AS revenue_rank
FROM channels
WINDOW hotel_month AS (PARTITION BY property_id, month_start)
