-- The three aggregated reports, with exact amounts.
summary AS (
    SELECT
        store, week, currency,
        count(order_id) AS gross_orders,
        count(*) FILTER (is_net_order) AS net_orders,
        count(*) FILTER (is_cancelled) AS cancelled_orders,
        count(*) FILTER (is_fully_refunded) AS fully_refunded_orders,
        count(*) FILTER (is_zero_current_total) AS zero_current_total_orders,
        sum(gross_total) AS gross_sales, sum(current_total) AS current_net_sales, sum(refund_amount) AS refunds,
        sum(COLUMNS('^(gross|refunded|net)_items$'))::BIGINT
    FROM reported
    GROUP BY store, week, currency
),
detail AS (
    SELECT
        store, week, currency, sku, product_title, variant_title,
        count(DISTINCT order_id) AS order_count_containing_sku,
        sum(COLUMNS('_quantity$'))::BIGINT,
        sum(COLUMNS('_line_sales$'))
    FROM lines
    GROUP BY store, week, currency, sku, product_title, variant_title
),
reconciled AS (
    SELECT
        s.*,
        coalesce(l.net, 0) AS sku_estimated_net_line_sales,
        coalesce(l.discounted, 0) AS sku_discounted_line_sales,
        current_net_sales - sku_estimated_net_line_sales AS difference_current_total_vs_sku_net
    FROM summary s
    LEFT JOIN (
        SELECT store, week, currency, sum(estimated_net_line_sales) AS net, sum(discounted_line_sales) AS discounted
        FROM lines GROUP BY ALL
    ) l ON l.store = s.store AND l.week = s.week AND l.currency IS NOT DISTINCT FROM s.currency
),
-- The five reports as queries return them, with amounts as doubles.
summary_report AS (
    SELECT store, week, currency, COLUMNS('_orders$'), COLUMNS('_sales$|^refunds$')::DOUBLE, COLUMNS('_items$')
    FROM summary
),
detail_report AS (SELECT COLUMNS(lambda name: name NOT LIKE '%sales'), COLUMNS('sales$')::DOUBLE FROM detail),
reconciled_report AS (
    SELECT store, week, currency, COLUMNS('_orders$'), COLUMNS('^(gross_sales|current_net_sales|refunds)$')::DOUBLE,
        COLUMNS('_items$'), COLUMNS('sku_')::DOUBLE
    FROM reconciled
),
order_report AS (
    SELECT
        store, week, created_at_paris, order_name, order_id, financial_status,
        is_cancelled, is_fully_refunded, is_zero_current_total, is_net_order, cancelled_at, currency,
        COLUMNS('^(gross|current)_total$')::DOUBLE, COLUMNS('subtotal_price|total_discounts')::DOUBLE,
        shipping_amount::DOUBLE AS shipping_amount, total_tax::DOUBLE AS total_tax,
        current_total_tax::DOUBLE AS current_total_tax, refund_amount::DOUBLE AS refund_amount,
        gross_items, refunded_items, net_items
    FROM reported
),
line_report AS (
    SELECT
        store, week, created_at_paris, order_name, order_id, financial_status,
        is_cancelled, is_fully_refunded, is_zero_current_total, is_net_order, currency,
        line_item_id, sku, product_title, variant_title, gross_quantity, refunded_quantity, net_quantity,
        COLUMNS('unit_price|gross_line_sales')::DOUBLE, COLUMNS('line_discount|(discounted|net)_line_sales')::DOUBLE
    FROM lines
),
-- Every row of every report, reduced to what control totals need.
report_rows AS (
    SELECT store, 'weekly_summary' AS report, week, net_items AS units, current_net_sales::DECIMAL(38, 6) AS sales
    FROM summary
    UNION ALL SELECT store, 'sku_weekly_detail', week, net_quantity, estimated_net_line_sales FROM detail
    UNION ALL SELECT store, 'reconciliation', week, net_items, current_net_sales::DECIMAL(38, 6) FROM reconciled
    UNION ALL SELECT store, 'order_audit', week, net_items, current_total::DECIMAL(38, 6) FROM reported
    UNION ALL SELECT store, 'line_audit', week, net_quantity, estimated_net_line_sales FROM lines
),
control_totals AS (
    SELECT store, report, sheet_number::INT AS sheet_number, count(week) AS row_count,
        coalesce(sum(units), 0)::BIGINT AS net_units, coalesce(sum(sales), 0)::DOUBLE AS net_sales
    FROM (
        SELECT store, unnest(range(1, 6)) AS sheet_number,
            unnest(['weekly_summary', 'sku_weekly_detail', 'reconciliation', 'order_audit', 'line_audit']) AS report
        FROM stores
    )
    LEFT JOIN report_rows USING (store, report)
    GROUP BY ALL
),
note AS (
    SELECT 'Order totals are the authority for finance; line figures serve product analysis. The two part ways '
        || 'over shipping, tax, order-level discounts, adjustments, rounding and unallocated refunds.' AS explanation
)
