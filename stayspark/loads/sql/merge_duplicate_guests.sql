WITH members AS (
    SELECT *, (SELECT count(*) FROM bookings b WHERE b.guest_id = g.guest_id) AS own_bookings,
           row_number() OVER (PARTITION BY cluster_id ORDER BY created_at, guest_id) AS seniority,
           row_number() OVER (PARTITION BY cluster_id ORDER BY updated_at, guest_id) AS recency
    FROM guests g JOIN {{duplicate_guest_clusters}} USING (guest_id)
)
SELECT first(COLUMNS('^(guest_id|guest_reference)$') ORDER BY seniority),
       first(COLUMNS('name$|email|phone_number|city|country_code|marketing_consent') ORDER BY
           if(trim(COLUMNS('name$|email|phone_number|city|country_code|marketing_consent')::TEXT,
                   ' ') <> '', -recency, seniority)),
       count(*) AS profiles, sum(own_bookings)::BIGINT AS total_bookings,
       sum(if(seniority > 1, own_bookings, 0))::BIGINT AS moved_bookings
FROM members
GROUP BY cluster_id
