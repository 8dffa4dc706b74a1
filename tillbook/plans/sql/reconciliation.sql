-- with: downloads, facts, reports
SELECT *, (SELECT explanation FROM note) AS explanation,
    row_number() OVER (PARTITION BY store ORDER BY week, currency NULLS LAST) AS sort_position
FROM reconciled_report
