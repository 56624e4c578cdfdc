SELECT guest_id, guest_reference, city, count(revenue) AS completed_stays,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS lifetime_room_revenue,
       min(check_in_date) AS first_stay_date, max(check_in_date) AS most_recent_stay_date
FROM guests LEFT JOIN {{guest_stays}} USING (guest_id)
GROUP BY ALL
