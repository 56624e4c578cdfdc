SELECT booking_id, factor::DECIMAL(12, 2) AS season_factor,
       if(regexp_full_match(booking_reference, 'BKG-[0-9]{1,18}'),
          try_cast(booking_reference[5:] AS BIGINT) % 15 * 0.01, 0)::DECIMAL(12, 2) AS adjustment,
       (base_nightly_rate::DECIMAL(24, 2) * (season_factor + adjustment))::DECIMAL(18, 2)
           AS seasonal_rate,
       (agreed_nightly_rate - seasonal_rate)::DECIMAL(18, 2) AS rate_gap
FROM bookings JOIN rooms USING (room_id) JOIN room_types USING (room_type_id)
JOIN {{seasons}} ON season_month = month(check_in_date)
