WITH segments(guest_segment, fewest_stays) AS (
    VALUES ('No completed stay', 0), ('One-time guest', 1), ('Repeat guest', 2), ('Loyal guest', 5)
)
SELECT guest_segment, count(*) AS guests,
       (100 * count(*) / (SELECT count(*) FROM guests))::DECIMAL(30, 9)::DECIMAL(18, 2)
           AS guest_share_pct,
       avg(lifetime_room_revenue)::DECIMAL(30, 9)::DECIMAL(18, 2) AS avg_customer_lifetime_value,
       sum(lifetime_room_revenue)::DECIMAL(18, 2) AS total_lifetime_room_revenue
FROM {{guest_lifetime_metrics}} ASOF JOIN segments ON completed_stays >= fewest_stays
GROUP BY guest_segment, fewest_stays
ORDER BY fewest_stays
