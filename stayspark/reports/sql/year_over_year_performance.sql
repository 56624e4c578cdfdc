WITH months AS (
    SELECT property_id, date_trunc('month', date_day)::DATE AS month_start,
           sum(revenue)::DECIMAL(18, 2) AS room_revenue,
           sum(occupied)::BIGINT AS occupied_room_nights
    FROM {{hotel_days}}
    GROUP BY ALL
)
SELECT m.*, prior.room_revenue AS prior_revenue,
       prior.occupied_room_nights AS prior_occupied_room_nights,
       (100 * (m.room_revenue - prior.room_revenue) / nullif(prior.room_revenue, 0))
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS revenue_growth_pct,
       (SELECT sum(y.room_revenue) FROM months y
        WHERE y.property_id = m.property_id AND year(y.month_start) = year(m.month_start)
          AND y.month_start <= m.month_start)::DECIMAL(18, 2) AS ytd_revenue
FROM months m
LEFT JOIN months prior
    ON prior.property_id = m.property_id AND prior.month_start + INTERVAL 1 YEAR = m.month_start
