-- with: downloads, facts
WITH specs AS MATERIALIZED (SELECT * FROM export_specs WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
covered AS (
    SELECT *, timezone(time_zone, timezone('UTC', created_ts)) AS spec_ts
    FROM facts JOIN specs USING (store)
    WHERE is_valid AND spec_ts BETWEEN start_local AND end_local
)
SELECT
    export_id, store, date_trunc('week', spec_ts)::DATE AS week, currency,
    count(order_id) AS gross_orders,
    count(*) FILTER (is_net_order) AS net_orders,
    count(*) FILTER (is_cancelled) AS cancelled_orders,
    count(*) FILTER (is_fully_refunded) AS fully_refunded_orders,
    count(*) FILTER (is_zero_current_total) AS zero_current_total_orders,
    sum(gross_total)::DOUBLE AS gross_sales,
    sum(current_total)::DOUBLE AS current_net_sales,
    sum(refund_amount)::DOUBLE AS refunds,
    sum(COLUMNS('^(gross|refunded|net)_items$'))::BIGINT
FROM covered
GROUP BY ALL
