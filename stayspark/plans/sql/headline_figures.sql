SELECT total_bookings, gross_room_revenue, net_cash_collected, active_guests, total_room_revenue,
       occupied_room_nights, available_room_nights,
       (SELECT count(*) FROM {{payment_reconciliation}}) AS unreconciled,
       (SELECT count(*) FROM {{missing_refunds}}) AS unrefunded,
       (SELECT count(*) FROM {{overlapping_stays}}) AS overlapping_pairs
FROM {{executive_snapshot}} POSITIONAL JOIN {{portfolio_kpis}}
