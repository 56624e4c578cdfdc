WITH levels AS (
    SELECT *, unnest(['portfolio', 'country', 'city', 'property']) AS place_level
    FROM {{hotel_days}}
), cells AS (
    SELECT place_level,
           if(place_level <> 'portfolio', country_code, NULL) AS country_code,
           if(place_level IN ('city', 'property'), city, NULL) AS city,
           if(place_level = 'property', property_id, NULL) AS property_id,
           unnest(['ALL', year(date_day)::TEXT, year(date_day) || '-Q' || quarter(date_day)])
               AS period,
           revenue, occupied, available
    FROM levels
)
SELECT * FROM {{performance_of_cells}}
