WITH RECURSIVE chains AS (
    SELECT payment_id, if(related_payment_id IS NULL, 'rooted', 'dangling') AS chain_state,
           payment_id AS root_payment_id, 0 AS depth
    FROM payments
    WHERE related_payment_id IS NULL OR related_payment_id NOT IN (SELECT payment_id FROM payments)
    UNION ALL
    SELECT p.payment_id, c.chain_state, c.root_payment_id, c.depth + 1
    FROM chains c JOIN payments p ON p.related_payment_id = c.payment_id
)
SELECT payment_id, coalesce(chain_state, 'cyclic') AS chain_state, root_payment_id, depth,
       nullif(count(depth) OVER (PARTITION BY root_payment_id), 0) AS chain_size
FROM payments LEFT JOIN chains USING (payment_id)
