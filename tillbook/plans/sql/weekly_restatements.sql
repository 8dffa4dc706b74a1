-- with: versions, all_versions, facts
WITH published AS (
    SELECT store, week, currency,
        count(*) FILTER (is_net_order) AS net_orders, sum(current_total) AS sales, sum(refund_amount) AS refunds
    FROM reported WHERE origin = 'download' GROUP BY ALL
),
restated AS (
    SELECT store, week, currency,
        count(*) FILTER (is_net_order) AS net_orders, sum(current_total) AS sales, sum(refund_amount) AS refunds
    FROM reported WHERE is_current GROUP BY ALL
)
SELECT
    coalesce(p.store, r.store) AS store, coalesce(p.week, r.week) AS week, coalesce(p.currency, r.currency) AS currency,
    CASE WHEN p.store IS NULL THEN 'added' WHEN r.store IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(p.net_orders, 0) AS published_net_orders, coalesce(r.net_orders, 0) AS restated_net_orders,
    coalesce(p.sales, 0)::DOUBLE AS published_net_sales, coalesce(r.sales, 0)::DOUBLE AS restated_net_sales,
    coalesce(p.refunds, 0)::DOUBLE AS published_refunds, coalesce(r.refunds, 0)::DOUBLE AS restated_refunds,
    (coalesce(r.sales, 0) - coalesce(p.sales, 0))::DOUBLE AS net_sales_change
FROM published p
FULL JOIN restated r ON r.store = p.store AND r.week = p.week AND r.currency IS NOT DISTINCT FROM p.currency
WHERE (p.net_orders, p.sales, p.refunds) IS DISTINCT FROM (r.net_orders, r.sales, r.refunds)
