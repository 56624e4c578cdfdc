SELECT 'completed_booking_payment_reconciliation' AS test_name, count(*) AS failed_rows
FROM {{payment_reconciliation}}
UNION ALL
SELECT 'cancelled_booking_refund_exists', count(*) FROM {{missing_refunds}}
UNION ALL
SELECT 'active_room_stay_overlap', count(*) FROM {{overlapping_stays}}
