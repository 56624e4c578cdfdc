WITH screened AS (
    SELECT *, fault IS NOT NULL OR open_link IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM raw_payments r
        WHERE r.batch_id = t.batch_id AND r.payment_reference = t.open_link
    ) AS is_bad
    FROM {{typed_payments}} t
), uploads AS (
    SELECT batch_id, count(*) AS total_rows, count_if(is_bad)::BIGINT AS bad_rows
    FROM screened GROUP BY ALL
), firsts AS (
    SELECT arg_min(batch_id, landing_id) AS batch_id
    FROM screened JOIN uploads USING (batch_id) ANTI JOIN payments USING (payment_reference)
    WHERE bad_rows = 0
    GROUP BY payment_reference
)
SELECT u.batch_id, if(bad_rows = 0, 'committed', 'failed') AS outcome, total_rows, bad_rows,
       count(f.batch_id) AS inserted_rows,
       if(bad_rows = 0, total_rows - count(f.batch_id), 0) AS skipped_rows
FROM uploads u LEFT JOIN firsts f ON f.batch_id = u.batch_id
GROUP BY u.batch_id, total_rows, bad_rows
