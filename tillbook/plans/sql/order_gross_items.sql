-- with: downloads, facts
SELECT store, order_id, line_count, gross_items
FROM reported
