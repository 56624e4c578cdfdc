WITH RECURSIVE landed AS (
    SELECT * REPLACE (coalesce(fault, if(
        payment_reference IN (SELECT payment_reference FROM payments)
        OR landing_id > min(landing_id) OVER (PARTITION BY payment_reference, fault),
        'skipped', NULL)) AS fault)
    FROM {{typed_payments}}
), candidates AS (SELECT * FROM landed WHERE fault IS NULL),
dangling AS (
    SELECT payment_reference FROM candidates
    WHERE open_link NOT IN (SELECT payment_reference FROM candidates)
    UNION
    SELECT c.payment_reference
    FROM candidates c JOIN dangling d ON c.open_link = d.payment_reference
)
SELECT *, coalesce(fault, if(payment_reference IN (FROM dangling), 'dangling', 'inserted'))
           AS outcome
FROM landed
