-- with: downloads, facts, baskets
WITH RECURSIVE holdings AS (
    SELECT store, order_id, baskets, [sku] AS bundle FROM items JOIN basket_counts USING (store)
    UNION ALL
    SELECT store, order_id, baskets, list_append(bundle, sku)
    FROM holdings JOIN items USING (store, order_id)
    WHERE sku > bundle[-1] AND len(bundle) < 4
    QUALIFY 500 * count(*) OVER (PARTITION BY store, bundle, sku) >= greatest(baskets, 500 * 3)
)
SELECT store, bundle[1] AS sku_1, bundle[2] AS sku_2, bundle[3] AS sku_3, bundle[4] AS sku_4,
    len(bundle)::INT AS bundle_size, count(*) AS order_count, count(*) / baskets AS support
FROM holdings
WHERE len(bundle) > 1
GROUP BY store, bundle, baskets
