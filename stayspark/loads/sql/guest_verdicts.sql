WITH checked AS (
    SELECT landing_id, landed_at AS created_at,
           nullif(COLUMNS(['guest_reference', 'first_name', 'last_name', 'email', 'country_code']),
               '')
               AS '\0',
           if(marketing_consent IN ('true', 'false', ''), marketing_consent = 'true', NULL)
               AS marketing_consent
    FROM raw_guests
), validated AS (
    SELECT *, len(broken) > 0
               OR guest_reference || first_name || last_name || marketing_consent IS NULL
                  AS is_invalid
    FROM {{guest_rule_breaks}}
), landed AS (
    SELECT *, CASE WHEN is_invalid THEN 'invalid'
                   WHEN guest_reference IN (SELECT guest_reference FROM guests)
                        OR landing_id > min(landing_id) OVER (PARTITION BY guest_reference,
                            is_invalid)
                   THEN 'skipped' END AS fault
    FROM validated
), shared AS (
    SELECT translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM (SELECT email FROM guests UNION ALL SELECT email FROM landed WHERE fault IS NULL)
    GROUP BY ALL HAVING count(email) > 1
)
SELECT *, coalesce(fault, if(lower(email) IN (FROM shared), 'email_conflict', 'inserted'))
           AS outcome
FROM landed
