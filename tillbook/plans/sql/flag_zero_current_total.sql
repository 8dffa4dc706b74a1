-- with: downloads, facts
SELECT store, order_id, current_total_price, is_zero_current_total
FROM facts
