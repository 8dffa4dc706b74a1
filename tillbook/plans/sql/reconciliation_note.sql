-- with: downloads, facts, reports
SELECT store, week, currency, difference_current_total_vs_sku_net, (SELECT explanation FROM note) AS explanation
FROM reconciled_report
