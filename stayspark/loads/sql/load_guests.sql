WITH verdicts AS {{guest_verdicts}}
SELECT v.landing_id, v.outcome, i.guest_reference, i.email, i.marketing_consent, i.created_at
FROM verdicts v LEFT JOIN verdicts i ON i.landing_id = v.landing_id AND i.outcome = 'inserted'
