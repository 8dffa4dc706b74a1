-- with: pages, facts, reports
SELECT * FROM reconciled_report
