WITH flagged AS (
    SELECT property_id, booking_channel, difference,
           booking_id IN (SELECT booking_id FROM {{missing_refunds}}) AS is_unrefunded,
           booking_id IN (SELECT unnest([booking_id_a, booking_id_b]) FROM {{overlapping_stays}})
               AS is_overlapping
    FROM bookings LEFT JOIN {{payment_reconciliation}} USING (booking_id)
)
SELECT property_id, booking_channel, count(*) AS total_bookings, count(difference) AS unreconciled,
       coalesce(sum(abs(difference)), 0)::DECIMAL(18, 2) AS unreconciled_amount,
       count_if(is_unrefunded)::BIGINT AS unrefunded,
       count_if(is_overlapping)::BIGINT AS overlapping,
       count_if(difference IS NOT NULL OR is_unrefunded OR is_overlapping)::BIGINT
           AS affected_bookings,
       (100 * affected_bookings / total_bookings)::DECIMAL(30, 9)::DECIMAL(18, 2) AS affected_pct
FROM flagged
GROUP BY property_id, booking_channel
