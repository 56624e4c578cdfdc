WITH verdicts AS {{booking_verdicts}}
SELECT v.landing_id, v.outcome, i.booking_reference, i.guest_id, i.room_id, i.booked_at,
       i.stay_nights, i.room_revenue_amount
FROM verdicts v LEFT JOIN verdicts i ON i.landing_id = v.landing_id AND i.outcome = 'inserted'
