-- with: downloads, facts
SELECT
    store, currency, period_kind, period_start::DATE AS period_start,
    count(order_id) AS gross_orders, count(*) FILTER (is_net_order) AS net_orders,
    sum(gross_total)::DOUBLE AS gross_sales, sum(current_total)::DOUBLE AS current_net_sales,
    sum(refund_amount)::DOUBLE AS refunds, sum(net_items)::BIGINT AS net_items,
    (sum(current_total) FILTER (is_net_order))::DOUBLE / net_orders AS average_net_order
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS period_kind,
        unnest([date_trunc('month', local_ts), date_trunc('quarter', local_ts), date_trunc('year', local_ts), NULL])
            AS period_start
    FROM reported
)
GROUP BY currency, period_kind, period_start, ROLLUP (store)
