-- with: downloads, facts, reports
SELECT store, week, currency, sku, product_title, variant_title, order_count_containing_sku FROM detail
