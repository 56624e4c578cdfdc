WITH checked AS (
    SELECT * REPLACE (
        if(won['email'] IS NULL, email, nullif(won['email'].text, '')) AS email,
        if(won['phone_number'] IS NULL, phone_number, nullif(won['phone_number'].text, ''))
            AS phone_number,
        if(won['city'] IS NULL, city, nullif(won['city'].text, '')) AS city,
        CASE WHEN won['marketing_consent'] IS NULL THEN marketing_consent
             WHEN won['marketing_consent'].text = '' THEN false
             ELSE won['marketing_consent'].as_boolean END AS marketing_consent,
        issued_at AS updated_at)
    FROM guests JOIN {{winning_assignments}} ON table_name = 'guests' AND row_id = guest_id
), valid AS (
    SELECT * FROM {{guest_rule_breaks}} WHERE len(broken) = 0 AND marketing_consent IS NOT NULL
), claims AS (
    SELECT guest_id,
           translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key
    FROM (FROM guests UNION ALL BY NAME FROM valid)
), updated AS (
    SELECT *, 'updated' AS outcome FROM valid v
    WHERE NOT EXISTS (
        SELECT 1 FROM claims c WHERE c.email_key = lower(v.email) AND c.guest_id <> v.guest_id)
), kept AS (
    SELECT *, CASE WHEN guest_id IN (SELECT guest_id FROM valid) THEN 'email_conflict'
                   WHEN guest_id IN (SELECT guest_id FROM checked) THEN 'invalid'
                   ELSE 'untouched' END AS outcome
    FROM guests ANTI JOIN updated USING (guest_id)
)
SELECT guest_id, outcome, email, phone_number, city, marketing_consent, updated_at
FROM (FROM updated UNION ALL BY NAME FROM kept)
