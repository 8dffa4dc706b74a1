-- with: downloads, facts
SELECT store, order_id, created_ts, local_ts
FROM facts
