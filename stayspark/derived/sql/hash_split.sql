SELECT booking_id, stratum, (('0x' || md5(booking_id)[:8])::BIGINT % 100)::INT AS score,
       CASE WHEN score < first_cut THEN 'a' WHEN score < second_cut THEN 'b'
           ELSE 'c' END AS split_label
FROM bookings JOIN {{seasons}} ON season_month = month(check_in_date)
