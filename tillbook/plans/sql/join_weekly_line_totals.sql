-- with: downloads, facts, reports
SELECT * EXCLUDE (difference_current_total_vs_sku_net) FROM reconciled_report
