-- with: downloads, facts, reports
SELECT store, week, currency, current_net_sales, sku_estimated_net_line_sales, difference_current_total_vs_sku_net
FROM reconciled_report
