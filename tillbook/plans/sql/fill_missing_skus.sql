-- with: downloads, facts
SELECT l.store, l.order_id, l.line_item_id, l.product_title, l.variant_title, d.sku AS proposed_sku,
    (epoch_us(l.created_ts) - epoch_us(d.created_ts)) // 1000000 AS donor_age_seconds
FROM (SELECT * FROM lines WHERE sku = '') l
LEFT JOIN (SELECT * FROM lines WHERE sku <> '' AND product_title <> '') d
    ON d.store = l.store AND d.product_title = l.product_title AND d.variant_title = l.variant_title
    AND d.created_ts <= l.created_ts
QUALIFY row_number() OVER (PARTITION BY l.doc, l.line_number ORDER BY d.created_ts DESC, d.sku) = 1
