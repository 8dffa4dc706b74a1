-- with: downloads, facts
SELECT store, order_id, is_cancelled, is_fully_refunded, is_zero_current_total, is_net_order
FROM facts
