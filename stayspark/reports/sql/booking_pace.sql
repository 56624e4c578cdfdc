SELECT property_id, date_trunc('month', date_day)::DATE AS month_start, days_before,
       count(*) AS room_nights, sum(agreed_nightly_rate)::DECIMAL(18, 2) AS room_revenue
FROM (SELECT *, unnest([0, 7, 30, 60]) AS days_before FROM {{booked_nights}})
WHERE year(date_day) BETWEEN 2023 AND 2025
  AND timezone('Europe/Amsterdam', booked_at)::DATE <= date_day - days_before
  AND coalesce(timezone('Europe/Amsterdam', cancelled_at)::DATE > date_day - days_before, true)
GROUP BY ALL
