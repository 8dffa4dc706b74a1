-- with: versions, current_versions, facts, reports
SELECT * FROM control_totals
