-- Unicode lowers the dotted capital I to two code points, which DuckDB's lower does not.
SELECT guest_id, email, lower(replace(email, chr(304), 'i' || chr(775))) AS email_key,
       count(*) OVER (PARTITION BY email_key) AS copies
FROM guests
WHERE email IS NOT NULL
QUALIFY copies > 1
