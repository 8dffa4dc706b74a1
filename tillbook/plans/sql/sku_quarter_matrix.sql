-- with: downloads, facts
SELECT
    store, sku,
    sum(net_quantity) FILTER (quarter = '2025-01-01')::BIGINT AS q1_2025,
    sum(net_quantity) FILTER (quarter = '2025-04-01')::BIGINT AS q2_2025,
    sum(net_quantity) FILTER (quarter = '2025-07-01')::BIGINT AS q3_2025,
    sum(net_quantity) FILTER (quarter = '2025-10-01')::BIGINT AS q4_2025,
    sum(net_quantity) FILTER (quarter = '2026-01-01')::BIGINT AS q1_2026,
    sum(net_quantity) FILTER (quarter = '2026-04-01')::BIGINT AS q2_2026,
    sum(net_quantity)::BIGINT AS total_net_quantity
FROM (SELECT *, date_trunc('quarter', local_ts) AS quarter FROM lines)
GROUP BY ALL
