-- with: downloads, facts
SELECT store, order_id, created_at, created_at_paris
FROM facts
