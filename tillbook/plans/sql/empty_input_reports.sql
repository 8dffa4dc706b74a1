-- with: downloads, facts, reports
SELECT store, report, sheet_number FROM control_totals WHERE row_count = 0
