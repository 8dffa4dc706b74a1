-- with: downloads, facts
SELECT store, order_id, created_at, week
FROM facts
