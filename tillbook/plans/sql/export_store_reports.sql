-- with: pages, facts, reports
WITH failed AS (
    SELECT store FROM checked_pages WHERE NOT is_sound
    UNION SELECT store FROM incomplete
    UNION SELECT store FROM facts WHERE NOT is_valid
)
SELECT store, report, sheet_number, 'written' AS status, row_count, net_units, net_sales
FROM control_totals ANTI JOIN failed USING (store)
UNION ALL
SELECT store, report, sheet_number, 'failed', NULL, NULL, NULL
FROM control_totals SEMI JOIN failed USING (store)
