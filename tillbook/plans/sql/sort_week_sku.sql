-- with: downloads, facts, reports
SELECT * FROM detail_report ORDER BY store, week, sku, currency NULLS LAST, product_title, variant_title
