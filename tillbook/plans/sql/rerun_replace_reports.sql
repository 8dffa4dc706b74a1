-- with: downloads, facts
WITH kept AS (SELECT doc FROM reported SEMI JOIN stores USING (store) WHERE store < 'm' OR local_ts >= '2026-03-01'),
kept_orders AS (SELECT * FROM reported SEMI JOIN kept USING (doc)),
kept_lines AS (SELECT * FROM lines SEMI JOIN kept USING (doc))
SELECT store, report, week, count(*) AS row_count
FROM (
    SELECT store, unnest(['weekly_summary', 'reconciliation']) AS report, week
    FROM (SELECT DISTINCT store, week, currency FROM kept_orders)
    UNION ALL SELECT store, 'sku_weekly_detail', week
    FROM (SELECT DISTINCT store, week, currency, sku, product_title, variant_title FROM kept_lines)
    UNION ALL SELECT store, 'order_audit', week FROM kept_orders
    UNION ALL SELECT store, 'line_audit', week FROM kept_lines
)
GROUP BY ALL
