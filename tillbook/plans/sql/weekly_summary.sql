-- with: downloads, facts, reports
SELECT *, row_number() OVER (PARTITION BY store ORDER BY week, currency NULLS LAST) AS sort_position
FROM summary_report
