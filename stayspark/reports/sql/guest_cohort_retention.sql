WITH stays AS (
    SELECT *, date_trunc('month', min(check_in_date) OVER (PARTITION BY guest_id))::DATE
               AS cohort_month
    FROM {{guest_stays}}
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, check_in_date)::INT AS months_since,
           count(DISTINCT guest_id) AS active_guests, sum(revenue)::DECIMAL(18, 2) AS room_revenue
    FROM stays
    GROUP BY ALL
), cohorts AS (SELECT cohort_month, count(DISTINCT guest_id) AS cohort_guests
FROM stays GROUP BY ALL)
SELECT cohort_month, months_since, cohort_guests, active_guests,
       (100 * active_guests / cohort_guests)::DECIMAL(30, 9)::DECIMAL(18, 2) AS retention_pct,
       room_revenue,
       (sum(room_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(18, 2)
           AS cumulative_revenue
FROM months JOIN cohorts USING (cohort_month)
