SELECT table_name, business_key, min(landing_id) AS landing_id,
       arg_min(batch_id, landing_id) AS batch_id, count(*) - 1 AS skipped_copies
FROM {{landing_keys}}
WHERE stored_id IS NULL
GROUP BY ALL
