-- with: downloads, facts, baskets
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY store, sku) AS sku_orders FROM items),
pairs AS (
    SELECT store, a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders,
        a.sku_orders AS a_orders, b.sku_orders AS b_orders
    FROM counted a JOIN counted b USING (store, order_id)
    WHERE a.sku < b.sku
    GROUP BY ALL
)
SELECT pairs.*, pair_orders / a_orders AS confidence_a_to_b, pair_orders / b_orders AS confidence_b_to_a,
    pair_orders * baskets / (a_orders * b_orders) AS lift
FROM pairs JOIN basket_counts USING (store)
WHERE pair_orders >= 2
