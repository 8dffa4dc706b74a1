-- with: downloads, facts
SELECT store, order_id, line_number, sku, product_title, variant_title
FROM lines
