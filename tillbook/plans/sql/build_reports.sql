-- with: downloads, facts, reports
SELECT * FROM control_totals
