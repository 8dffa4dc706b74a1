-- with: downloads, facts
SELECT store, order_id, line_number, gross_quantity, unit_price::DOUBLE AS unit_price,
    gross_line_sales::DOUBLE AS gross_line_sales
FROM lines
