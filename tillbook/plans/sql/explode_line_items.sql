-- with: downloads, facts
SELECT store, order_id, line_number, line_item_id, week, created_at_paris, order_name, financial_status, currency,
    is_cancelled, is_fully_refunded, is_zero_current_total, is_net_order
FROM lines
