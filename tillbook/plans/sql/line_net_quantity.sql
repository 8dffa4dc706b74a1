-- with: downloads, facts
SELECT store, order_id, line_number, gross_quantity, refunded_quantity, net_quantity
FROM lines
