WITH milestones AS (
    SELECT booking_id,
           min(changed_at) FILTER (booking_status = 'confirmed') AS confirmed_at,
           min(changed_at) FILTER (booking_status = 'checked_in') AS checked_in_at,
           max(changed_at) FILTER (booking_status = 'checked_out') AS checked_out_at
    FROM booking_status_log
    GROUP BY ALL
), cash AS (
    SELECT booking_id, sum(amount) FILTER (payment_status = 'captured') AS captured,
           sum(amount) FILTER (payment_status = 'refunded') AS refunded
    FROM payments
    GROUP BY ALL
)
SELECT booking_id, coalesce(property_code, 'unknown') AS property_code,
       coalesce(room_type_name, 'unknown') AS room_type_name,
       coalesce(guest_reference, 'unknown') AS guest_reference, booking_status, check_in_date,
       week(check_in_date)::SMALLINT AS arrival_week, lead_time_days,
       (check_out_date - check_in_date)::INT AS stay_nights,
       revenue::DECIMAL(18, 2) AS room_revenue_amount, confirmed_at, checked_in_at, checked_out_at,
       coalesce(captured, 0)::DECIMAL(18, 2) AS captured_amount,
       coalesce(refunded, 0)::DECIMAL(18, 2) AS refunded_amount
FROM {{valued_bookings}}
JOIN {{booking_lead_time}} USING (booking_id)
LEFT JOIN milestones USING (booking_id)
LEFT JOIN cash USING (booking_id)
LEFT JOIN hotel_properties USING (property_id)
LEFT JOIN guests USING (guest_id)
LEFT JOIN rooms USING (room_id)
LEFT JOIN room_types USING (room_type_id)
