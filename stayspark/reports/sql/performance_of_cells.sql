-- Rolls up a relation named cells by all its columns other than the three measures.
-- DuckDB divides in floating point. Going through nine decimals restores exact ties for rounding.
SELECT * EXCLUDE (revenue, occupied, available),
       sum(revenue)::DECIMAL(18, 2) AS total_room_revenue,
       sum(occupied)::BIGINT AS occupied_room_nights,
       sum(available)::BIGINT AS available_room_nights,
       (100 * sum(occupied) / nullif(sum(available), 0))::DECIMAL(30, 9)::DECIMAL(18, 2)
           AS occupancy_rate_pct,
       (sum(revenue) / nullif(sum(occupied), 0))::DECIMAL(30, 9)::DECIMAL(18, 2) AS adr,
       (sum(revenue) / nullif(sum(available), 0))::DECIMAL(30, 9)::DECIMAL(18, 2) AS revpar
FROM cells
GROUP BY ALL
