-- The SKUs of each basket, and how many baskets each store has.
items AS MATERIALIZED (
    SELECT DISTINCT store, order_id, sku FROM lines WHERE order_id IS NOT NULL AND sku <> '' AND gross_quantity > 0
),
basket_counts AS (SELECT store, count(DISTINCT order_id) AS baskets FROM items GROUP BY store)
