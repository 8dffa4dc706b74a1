-- with: downloads, facts
SELECT store, order_id, cancelled_at, is_cancelled
FROM facts
