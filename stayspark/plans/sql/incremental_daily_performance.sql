WITH earlier AS {{hotel_days}},
corrected AS (
    SELECT u.*, property_id FROM {{apply_booking_updates}} u JOIN bookings USING (booking_id)
), later AS (WITH bookings AS (FROM corrected) FROM {{hotel_days}})
SELECT property_id, date_day, earlier.occupied AS occupied_before, later.occupied AS occupied_after,
       earlier.revenue AS revenue_before, later.revenue AS revenue_after
FROM earlier JOIN later USING (property_id, date_day)
WHERE earlier.occupied <> later.occupied OR earlier.revenue <> later.revenue
