-- with: downloads, facts
SELECT store, order_id, refunded_items
FROM reported
