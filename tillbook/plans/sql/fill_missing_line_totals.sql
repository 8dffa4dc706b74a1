-- with: downloads, facts, reports
SELECT store, week, currency, sku_estimated_net_line_sales, sku_discounted_line_sales FROM reconciled_report
