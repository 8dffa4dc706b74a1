-- with: versions, current_versions, facts
SELECT store, order_id, line_number, week, currency, line_item_id, sku,
    gross_quantity, refunded_quantity, net_quantity, estimated_net_line_sales::DOUBLE AS estimated_net_line_sales
FROM lines
