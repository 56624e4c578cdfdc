FROM guests UNION ALL BY NAME
SELECT 'new ' || landing_id AS guest_id, guest_reference, email
FROM {{guest_verdicts}} WHERE outcome = 'inserted'
