WITH spenders AS (
    SELECT sum(revenue)::DECIMAL(18, 2) AS spent,
           (10 * (row_number() OVER (ORDER BY sum(revenue) DESC, guest_id) - 1)
               // count(*) OVER () + 1)::INT AS decile
    FROM {{guest_stays}}
    GROUP BY guest_id
)
SELECT decile, count(*) AS guests, min(spent) AS min_revenue, max(spent) AS max_revenue,
       sum(spent)::DECIMAL(18, 2) AS total_revenue,
       (100 * sum(spent) / nullif(sum(sum(spent)) OVER (), 0))
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS revenue_share_pct,
       (100 * sum(sum(spent)) OVER (ORDER BY decile) / nullif(sum(sum(spent)) OVER (), 0))
           ::DECIMAL(30, 9)::DECIMAL(18, 2) AS cumulative_share_pct
FROM spenders
GROUP BY decile
