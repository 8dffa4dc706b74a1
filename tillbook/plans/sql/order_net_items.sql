-- with: downloads, facts
SELECT store, order_id, gross_items, refunded_items, net_items
FROM reported
