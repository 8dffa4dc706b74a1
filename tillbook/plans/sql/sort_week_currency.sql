-- with: downloads, facts, reports
SELECT * FROM summary_report ORDER BY store, week, currency NULLS LAST
