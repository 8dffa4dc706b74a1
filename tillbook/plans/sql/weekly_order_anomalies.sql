-- with: downloads, facts, weeks
WITH series AS (
    SELECT store, week, count(*) FILTER (is_net_order) AS net_orders
    FROM (SELECT store, unnest((SELECT mondays FROM weeks)) AS week FROM reported GROUP BY store)
    LEFT JOIN reported USING (store, week)
    GROUP BY ALL
)
SELECT *, (net_orders - baseline) / greatest(spread, 1) AS score, abs(score) > 5 AS is_anomaly
FROM (
    SELECT s.*, median(h.net_orders::DOUBLE) AS baseline, mad(h.net_orders::DOUBLE) AS spread
    FROM series s JOIN series h ON h.store = s.store AND h.week BETWEEN s.week - 56 AND s.week - 7
    WHERE s.week >= '2025-02-24'
    GROUP BY ALL
)
