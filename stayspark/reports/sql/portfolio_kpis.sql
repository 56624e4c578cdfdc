WITH cells AS (SELECT revenue, occupied, available FROM {{hotel_days}})
SELECT * FROM {{performance_of_cells}}
