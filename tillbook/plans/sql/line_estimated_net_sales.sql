-- with: downloads, facts
SELECT store, order_id, line_number, discounted_line_sales::DOUBLE AS discounted_line_sales, gross_quantity,
    net_quantity, estimated_net_line_sales::DOUBLE AS estimated_net_line_sales
FROM lines
