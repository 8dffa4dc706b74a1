-- with: downloads, facts
SELECT store, order_id, line_number, line_item_id, refunded_quantity
FROM lines
