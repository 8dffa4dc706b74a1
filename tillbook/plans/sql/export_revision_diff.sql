-- with: versions, both_editions, facts, reports
WITH all_rows AS (
    SELECT store, 'weekly_summary' AS report, week, currency, current_net_sales AS net, to_json(r) AS content
    FROM summary_report r
    UNION ALL BY NAME
    SELECT store, 'sku_weekly_detail' AS report, week, currency, sku, product_title, variant_title,
        estimated_net_line_sales AS net, to_json(r) AS content
    FROM detail_report r
    UNION ALL BY NAME
    SELECT store, 'reconciliation' AS report, week, currency, current_net_sales AS net, to_json(r) AS content
    FROM reconciled_report r
    UNION ALL BY NAME
    SELECT store, 'order_audit' AS report, order_id, current_total AS net, to_json(r) AS content FROM order_report r
    UNION ALL BY NAME
    SELECT store, 'line_audit' AS report, order_id, line_item_id, estimated_net_line_sales AS net, to_json(r) AS content
    FROM line_report r
),
editions AS (
    SELECT store[1] = 'L' AS is_later,
        * REPLACE (store[2:] AS store, json_merge_patch(content, '{"store": null}')::VARCHAR AS content)
    FROM all_rows
),
differing AS (
    SELECT
        store, report, week, currency, sku, product_title, variant_title, order_id, line_item_id,
        list_sort(coalesce(list(content) FILTER (NOT is_later), [])) AS earlier,
        list_sort(coalesce(list(content) FILTER (is_later), [])) AS later,
        (sum(net::DECIMAL(38, 6)) FILTER (NOT is_later))::DOUBLE AS earlier_net_sales,
        (sum(net::DECIMAL(38, 6)) FILTER (is_later))::DOUBLE AS later_net_sales
    FROM editions
    GROUP BY ALL
)
SELECT
    * EXCLUDE (earlier, later, earlier_net_sales, later_net_sales),
    CASE WHEN len(earlier) = 0 THEN 'added' WHEN len(later) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN coalesce(array_to_string(list_sort([
        name FOR name IN list_append(json_keys(earlier[1]), 'store')
        IF list_sort([content ->> name FOR content IN earlier])
            IS DISTINCT FROM list_sort([content ->> name FOR content IN later])
    ]), ','), '') END AS changed_columns,
    len(earlier) AS earlier_rows, len(later) AS later_rows, earlier_net_sales, later_net_sales
FROM differing
WHERE earlier <> later
