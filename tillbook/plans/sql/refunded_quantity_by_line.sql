-- with: downloads, facts
SELECT
    store, order_id, r.line_item_id, refunded_quantity,
    count(o.doc) AS matching_lines,
    coalesce(sum(gross_quantity), 0)::BIGINT AS ordered_quantity,
    CASE
        WHEN matching_lines = 0 THEN 'unmatched'
        WHEN refunded_quantity > ordered_quantity THEN 'over_refunded'
        ELSE 'ok'
    END AS verdict
FROM reported
JOIN (SELECT doc, line_item_id, sum(units)::BIGINT AS refunded_quantity FROM returned GROUP BY ALL) r USING (doc)
LEFT JOIN ordered o ON o.doc = r.doc AND o.line_item_id IS NOT DISTINCT FROM r.line_item_id
GROUP BY r.doc, store, order_id, r.line_item_id, refunded_quantity
