SELECT property_id,
       (row_number() OVER (hotel ORDER BY sum(revenue) DESC, guest_id))::INT AS guest_rank,
       guest_id, guest_reference, count(*) AS completed_stays,
       sum(revenue)::DECIMAL(18, 2) AS room_revenue,
       (100 * sum(revenue) / nullif(sum(sum(revenue)) OVER hotel, 0))
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS revenue_share_pct
FROM {{guest_stays}} JOIN guests USING (guest_id)
GROUP BY property_id, guest_id, guest_reference
WINDOW hotel AS (PARTITION BY property_id)
QUALIFY guest_rank <= 10
