-- with: downloads, facts, reports
SELECT *, row_number() OVER (
    PARTITION BY store ORDER BY week, sku, currency NULLS LAST, product_title, variant_title
) AS sort_position
FROM detail_report
