SELECT DISTINCT table_name, business_key, stored_id IS NULL AS is_new, stored_id,
       coalesce(stored_id, format('{}-{}-8{}-8{}-{}', digest[1:8], digest[9:12], digest[13:15],
                                  digest[16:18], digest[19:30])) AS row_id
FROM (SELECT *, sha256(concat_ws(':', table_name, length(business_key), business_key)) AS digest
      FROM {{landing_keys}})
