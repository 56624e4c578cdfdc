-- What each distinct text of a relation named texts means as each type; null if unreadable.
SELECT DISTINCT text,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001',
          try_cast(text AS DATE), NULL) AS as_date,
       if(regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                  || '(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)') AND text >= '0001',
          try_cast(text AS TIMESTAMPTZ), NULL) AS as_instant,
       if(text IN ('true', 'false'), text = 'true', NULL) AS as_boolean,
       if(regexp_full_match(text, '-?\d+'), try_cast(text AS SMALLINT), NULL) AS as_smallint,
       if(regexp_full_match(text, '-?\d+(\.\d+)?'),
          try_cast(round(try_cast(regexp_extract(text, '-?\d+(\.\d{1,3})?') AS DECIMAL(30, 3)), 2)
                   AS DECIMAL(12, 2)), NULL) AS as_money
FROM texts
