WITH texts AS (
    SELECT unnest([booked_at, check_in_date, check_out_date, adults_count, children_count,
                   agreed_nightly_rate, cancelled_at]) AS text
    FROM raw_bookings
), readings AS {{readings_of_texts}},
single_guests AS (
    SELECT guest_reference, min(guest_id) AS guest_id
    FROM guests WHERE guest_reference <> '' GROUP BY ALL HAVING count(*) = 1
), checked AS (
    SELECT landing_id, landed_at, property_id, room_id, guest_id,
           nullif(r.booking_reference, '') AS booking_reference,
           if(r.booked_at = '', landed_at, booked.as_instant) AS booked_at,
           arrival.as_date AS check_in_date,
           departure.as_date AS check_out_date,
           nullif(r.booking_status, '') AS booking_status,
           nullif(r.booking_channel, '') AS booking_channel,
           if(r.adults_count = '', 1, adults.as_smallint)::SMALLINT AS adults_count,
           if(r.children_count = '', 0, children.as_smallint)::SMALLINT AS children_count,
           if(r.currency_code = '', 'EUR', r.currency_code) AS currency_code,
           rate.as_money AS agreed_nightly_rate,
           cancelled.as_instant AS cancelled_at,
           concat_ws(',',
               if(r.adults_count <> '' AND adults.as_smallint IS NULL, 'adults_count', NULL),
               if(r.agreed_nightly_rate <> '' AND rate.as_money IS NULL, 'agreed_nightly_rate',
                   NULL),
               if(r.booked_at <> '' AND booked.as_instant IS NULL, 'booked_at', NULL),
               if(r.cancelled_at <> '' AND cancelled.as_instant IS NULL, 'cancelled_at', NULL),
               if(r.check_in_date <> '' AND arrival.as_date IS NULL, 'check_in_date', NULL),
               if(r.check_out_date <> '' AND departure.as_date IS NULL, 'check_out_date', NULL),
               if(r.children_count <> '' AND children.as_smallint IS NULL, 'children_count', NULL)
           ) AS unreadable_columns
    FROM raw_bookings r
    LEFT JOIN {{single_rooms}} USING (property_code, room_number)
    LEFT JOIN single_guests USING (guest_reference)
    LEFT JOIN readings booked ON booked.text = r.booked_at
    LEFT JOIN readings arrival ON arrival.text = r.check_in_date
    LEFT JOIN readings departure ON departure.text = r.check_out_date
    LEFT JOIN readings adults ON adults.text = r.adults_count
    LEFT JOIN readings children ON children.text = r.children_count
    LEFT JOIN readings rate ON rate.text = r.agreed_nightly_rate
    LEFT JOIN readings cancelled ON cancelled.text = r.cancelled_at
)
SELECT *, (check_out_date - check_in_date)::INT AS stay_nights,
       try_cast(stay_nights * agreed_nightly_rate::DECIMAL(24, 2) AS DECIMAL(12, 2))
           AS room_revenue_amount,
       CASE WHEN room_id IS NULL OR guest_id IS NULL THEN 'unresolved'
            WHEN unreadable_columns <> '' OR len(broken) > 0 OR room_revenue_amount IS NULL
                 OR booking_reference IS NULL OR booked_at IS NULL OR booking_status IS NULL
                 OR booking_channel IS NULL OR adults_count IS NULL OR children_count IS NULL
                 OR currency_code IS NULL THEN 'invalid' END AS fault
FROM {{booking_rule_breaks}}
