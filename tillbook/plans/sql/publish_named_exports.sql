-- with: downloads, facts
WITH fates AS (
    SELECT store, output_name,
        (SELECT count(*) FROM facts WHERE facts.store = stores.store AND NOT is_valid) AS invalid_documents,
        count(*) OVER (PARTITION BY output_name) > 1 AS clashes
    FROM stores
),
held AS MATERIALIZED (
    SELECT doc, store, currency,
        if(invalid_documents > 0, local_ts, timezone('America/New_York', timezone('UTC', created_ts))) AS clock,
        date_trunc('week', clock) AS held_week
    FROM facts JOIN fates USING (store)
    WHERE NOT clashes AND if(invalid_documents > 0, is_reported, clock BETWEEN '2026-01-01' AND '2026-05-31 23:59:59')
)
SELECT
    store, output_name,
    CASE WHEN clashes THEN 'name_clash' WHEN invalid_documents > 0 THEN 'refused' ELSE 'replaced' END AS status,
    invalid_documents,
    coalesce(weeks, 0) AS summary_rows, coalesce(skus, 0) AS sku_rows, coalesce(weeks, 0) AS reconciliation_rows,
    coalesce(orders, 0) AS order_rows, coalesce(items, 0) AS line_rows,
    strftime(last_clock, '%Y-%m-%d %H:%M:%S') AS last_created_local
FROM fates
LEFT JOIN (
    SELECT store, count(DISTINCT (held_week, currency)) AS weeks, count(*) AS orders, max(clock) AS last_clock
    FROM held GROUP BY store
) USING (store)
LEFT JOIN (
    SELECT store, count(DISTINCT (held_week, currency, sku, product_title, variant_title)) AS skus, count(*) AS items
    FROM held JOIN ordered USING (doc) GROUP BY store
) USING (store)
