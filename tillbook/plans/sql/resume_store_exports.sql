-- with: downloads, facts, reports
SELECT
    store,
    if(store < 'm', 1, 2) AS finished_in_run,
    max(row_count) FILTER (report = 'weekly_summary') AS summary_rows,
    max(row_count) FILTER (report = 'sku_weekly_detail') AS sku_rows,
    max(row_count) FILTER (report = 'reconciliation') AS reconciliation_rows,
    max(row_count) FILTER (report = 'order_audit') AS order_rows,
    max(row_count) FILTER (report = 'line_audit') AS line_rows
FROM control_totals
GROUP BY store
