-- with: downloads, facts
SELECT store, order_id, line_number, gross_line_sales::DOUBLE AS gross_line_sales,
    line_discount::DOUBLE AS line_discount, discounted_line_sales::DOUBLE AS discounted_line_sales
FROM lines
