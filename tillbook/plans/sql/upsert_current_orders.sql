-- with: versions, current_versions, facts
SELECT store, order_id, origin, version_at, financial_status, currency, is_cancelled,
    COLUMNS('^(gross_total|current_total|refund_amount)$')::DOUBLE, line_count
FROM facts
