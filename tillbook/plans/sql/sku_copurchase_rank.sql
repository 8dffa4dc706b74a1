-- with: downloads, facts, baskets
WITH RECURSIVE
edges AS MATERIALIZED (
    SELECT store, a.sku, b.sku AS neighbour, count(*) AS weight
    FROM items a JOIN items b USING (store, order_id)
    WHERE a.sku <> b.sku
    GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT store, sku, count(*) AS neighbour_count, sum(weight) AS total, count(*) OVER (PARTITION BY store) AS n
    FROM edges
    GROUP BY store, sku
),
scores(step, store, sku, score) AS (
    SELECT 0, store, sku, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, store, neighbour, 0.15 / n + 0.85 * sum(score * weight / total)
    FROM scores JOIN nodes USING (store, sku) JOIN edges USING (store, sku)
    WHERE step < 10
    GROUP BY step, store, neighbour, n
)
SELECT store, sku, neighbour_count, score FROM scores JOIN nodes USING (store, sku) WHERE step = 10
