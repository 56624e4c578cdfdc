-- Per updated row: when it was last updated, and the readings of the winning text of each column.
WITH winners AS (
    SELECT *, new_value AS text FROM {{update_assignments}}
    WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id, column_name ORDER BY issued_at DESC, update_id DESC) = 1
), texts AS (FROM winners),
assigned AS (
    SELECT table_name, row_id,
           map_from_entries(list((column_name, struct_pack(
               text, as_date, as_instant, as_boolean, as_smallint, as_money)))) AS won
    FROM winners LEFT JOIN {{readings_of_texts}} USING (text)
    GROUP BY ALL
)
SELECT * FROM (SELECT table_name, row_id, max(issued_at) AS issued_at FROM row_updates GROUP BY ALL)
LEFT JOIN assigned USING (table_name, row_id)
