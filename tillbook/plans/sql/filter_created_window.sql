-- with: downloads, facts
SELECT store, order_id, created_at, financial_status
FROM reported
