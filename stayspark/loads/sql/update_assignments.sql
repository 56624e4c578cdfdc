-- The last assignment to each column within each update.
SELECT update_id, table_name, row_id, issued_at, entry.column_name, entry.new_value
FROM (SELECT *, unnest(assignments) AS entry, generate_subscripts(assignments, 1) AS place
      FROM row_updates)
QUALIFY row_number() OVER (PARTITION BY update_id, entry.column_name ORDER BY place DESC) = 1
