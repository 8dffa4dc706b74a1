-- with: downloads, facts
SELECT store, sku, product_title, variant_title,
    count(*) AS line_count, min(week) AS first_week, max(week) AS last_week,
    row_number() OVER (PARTITION BY store, sku ORDER BY max(created_ts) DESC, product_title, variant_title) = 1
        AS is_current
FROM lines
WHERE sku <> ''
GROUP BY store, sku, product_title, variant_title
QUALIFY count(*) OVER (PARTITION BY store, sku) > 1
