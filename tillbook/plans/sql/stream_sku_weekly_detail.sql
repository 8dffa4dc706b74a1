-- with: newest_messages, facts, reports
SELECT * FROM detail_report
