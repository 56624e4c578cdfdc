WITH cells AS (
    SELECT date_trunc('month', date_day)::DATE AS month_start, revenue, occupied, available
    FROM {{hotel_days}}
)
SELECT * FROM {{performance_of_cells}} ORDER BY month_start
