WITH cells AS {{proposed_cells}},
contents AS (
    SELECT table_name, row_id, issued_at, bool_or(is_defective) AS is_defective,
           map_from_entries(list((column_name, stored))) AS was,
           map_from_entries(list((column_name, proposed))) AS becomes
    FROM cells GROUP BY ALL
), checked AS (
    SELECT * REPLACE (
        check_in_date::DATE AS check_in_date, check_out_date::DATE AS check_out_date,
        adults_count::INT AS adults_count, children_count::INT AS children_count,
        agreed_nightly_rate::DECIMAL(24, 2) AS agreed_nightly_rate,
        amount::DECIMAL(12, 2) AS amount)
    FROM (SELECT table_name, row_id, column_name, proposed FROM cells WHERE issued_at IS NOT NULL)
    PIVOT (min(proposed) FOR column_name IN (
        property_code, country_code, currency_code, base_nightly_rate, max_occupancy,
        guest_reference, email, booking_reference, booking_status, booking_channel, check_in_date,
        check_out_date, adults_count, children_count, agreed_nightly_rate, cancelled_at,
        payment_reference, payment_type, payment_method, payment_status, amount))
), breaking AS (
    FROM {{hotel_rule_breaks}} WHERE table_name = 'hotel_properties' AND len(broken) > 0
    UNION ALL FROM {{guest_rule_breaks}} WHERE table_name = 'guests' AND len(broken) > 0
    UNION ALL FROM {{booking_rule_breaks}} WHERE table_name = 'bookings' AND len(broken) > 0
    UNION ALL FROM {{payment_rule_breaks}} WHERE table_name = 'payments' AND len(broken) > 0
    UNION ALL BY NAME FROM checked
    WHERE base_nightly_rate::DECIMAL(12, 2) < 0 OR max_occupancy::INT NOT BETWEEN 1 AND 20
       OR (check_out_date - check_in_date) * agreed_nightly_rate >= 10000000000
), valid AS (
    FROM contents ANTI JOIN breaking USING (table_name, row_id)
    WHERE issued_at IS NOT NULL AND NOT is_defective
), versions AS (
    SELECT table_name, row_id, false AS is_proposed, was AS has FROM contents
    UNION ALL SELECT table_name, row_id, true, becomes FROM valid
), keys AS (
    SELECT table_name, row_id, scope, key, bool_and(is_proposed) AS is_new
    FROM (SELECT *, unnest([if(table_name LIKE 'room%', has['property_id'], ''), 'email']) AS scope,
                 unnest([coalesce(has['property_code'], has['room_type_code'], has['room_number'],
                                  has['guest_reference'], has['booking_reference'],
                                  has['payment_reference']),
                         translate(has['email'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                   'abcdefghijklmnopqrstuvwxyz')]) AS key
          FROM versions)
    WHERE key IS NOT NULL GROUP BY ALL
), stays AS (
    SELECT table_name, row_id, is_proposed, has['room_id'] AS room_id,
           has['check_in_date']::DATE AS arrives, has['check_out_date']::DATE AS leaves
    FROM versions WHERE has['booking_status'] NOT IN ('cancelled', 'no_show')
), parents(link, hotel, id) AS (
    SELECT 'property_id', NULL, property_id FROM hotel_properties
    UNION ALL SELECT 'room_type_id', property_id, room_type_id FROM room_types
    UNION ALL SELECT 'room_id', property_id, room_id FROM rooms
    UNION ALL SELECT 'guest_id', NULL, guest_id FROM guests
    UNION ALL SELECT 'booking_id', NULL, booking_id FROM bookings
    UNION ALL SELECT 'related_payment_id', NULL, payment_id FROM payments
), new_links AS (
    SELECT table_name, row_id, column_name AS link, proposed AS id, becomes['property_id'] AS hotel
    FROM cells JOIN valid USING (table_name, row_id)
    WHERE ends_with(column_name, '_id') AND proposed IS NOT NULL
      AND (proposed IS DISTINCT FROM stored OR link = 'room_id' AND hotel <> was['property_id'])
), findings(table_name, row_id, precedence, outcome) AS (
    SELECT table_name, row_id, 1, 'invalid' FROM contents ANTI JOIN valid USING (table_name, row_id)
    UNION ALL
    SELECT table_name, row_id, 2, 'duplicate_key' FROM keys
    QUALIFY is_new AND count(*) OVER (PARTITION BY table_name, scope, key) > 1
    UNION ALL
    SELECT table_name, row_id, 3, 'overlap' FROM stays s SEMI JOIN stays o
    ON o.room_id = s.room_id AND o.row_id <> s.row_id
       AND greatest(o.arrives, s.arrives) < least(o.leaves, s.leaves)
    WHERE is_proposed
    UNION ALL
    SELECT table_name, row_id, 4, 'missing_parent' FROM new_links l ANTI JOIN parents p
    ON p.link = l.link AND p.id = l.id AND (p.hotel IS NULL OR p.hotel = l.hotel)
    UNION ALL
    SELECT table_name, row_id, 5, 'updated' FROM valid
), final AS (
    SELECT *, if(outcome = 'updated', proposed, stored) AS value
    FROM cells JOIN (SELECT table_name, row_id, arg_min(outcome, precedence) AS outcome
                     FROM findings GROUP BY ALL) USING (table_name, row_id)
    WHERE issued_at IS NOT NULL AND (is_assigned OR column_name = 'updated_at')
)
SELECT table_name, row_id, column_name, outcome,
       if(ends_with(column_name, '_at'),
          strftime(value::TIMESTAMPTZ AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), value)
           AS final_value
FROM final
