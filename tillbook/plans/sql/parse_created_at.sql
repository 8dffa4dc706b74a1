-- with: downloads, facts
SELECT store, order_id, created_at, created_ts
FROM facts
