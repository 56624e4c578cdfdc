WITH RECURSIVE contacts AS (
    SELECT guest_id, 'e' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM guests WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT guest_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM guests WHERE length(digits) >= 7
), reachable AS (
    SELECT guest_id, guest_id AS other FROM guests
    UNION
    SELECT r.guest_id, b.guest_id
    FROM reachable r JOIN contacts a ON a.guest_id = r.other JOIN contacts b USING (contact)
), members AS (SELECT guest_id, min(other) AS cluster_id FROM reachable GROUP BY ALL)
SELECT guest_id, cluster_id, count(*) OVER cluster AS cluster_size,
       (sum(completed_stays) OVER cluster)::BIGINT AS cluster_stays,
       (sum(lifetime_room_revenue) OVER cluster)::DECIMAL(18, 2) AS cluster_revenue
FROM members JOIN {{guest_lifetime_metrics}} USING (guest_id)
WINDOW cluster AS (PARTITION BY cluster_id)
