WITH windows AS (SELECT *, unnest([7, 28]) AS window_days FROM {{hotel_days}}),
reached AS (SELECT *, date_day + unnest(range(window_days))::INT AS last_day FROM windows),
cells AS (
    SELECT property_id, last_day AS date_day, window_days,
           least(window_days, last_day - DATE '2022-12-31')::INT AS days_counted,
           revenue, occupied, available
    FROM reached
    WHERE last_day < DATE '2026-01-01'
)
SELECT property_id, date_day, window_days, days_counted, occupancy_rate_pct, adr, revpar
FROM {{performance_of_cells}}
