WITH bands AS (
    SELECT property_id, booking_channel,
           CASE WHEN nights = 1 THEN '1' WHEN nights = 2 THEN '2' WHEN nights <= 4 THEN '3-4'
                WHEN nights <= 7 THEN '5-7' WHEN nights <= 28 THEN '8-28'
                    ELSE '29+' END AS stay_length,
           count(*) AS completed_stays, sum(nights)::BIGINT AS room_nights,
           sum(revenue)::DECIMAL(18, 2) AS room_revenue
    FROM (SELECT *, check_out_date - check_in_date AS nights FROM {{valued_bookings}})
    WHERE booking_status = 'checked_out' AND nights > 0
    GROUP BY ALL
)
SELECT *, (room_revenue / room_nights)::DECIMAL(30, 9)::DECIMAL(18, 2) AS adr,
       (100 * room_revenue / nullif(sum(room_revenue) OVER (PARTITION BY property_id), 0))
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS revenue_share_pct
FROM bands
