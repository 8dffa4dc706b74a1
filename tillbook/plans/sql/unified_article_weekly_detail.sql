-- with: downloads, facts, articles
WITH grouped AS (
    SELECT lines.*, coalesce(group_sku, '') AS group_sku FROM lines LEFT JOIN articles USING (store, sku)
),
names AS (
    SELECT store, group_sku, sku AS latest_sku, product_title AS latest_title
    FROM grouped
    QUALIFY row_number() OVER (PARTITION BY store, group_sku ORDER BY created_ts DESC, sku, product_title) = 1
)
SELECT store, week, currency, group_sku, latest_sku, latest_title, count(DISTINCT order_id) AS order_count,
    sum(net_quantity)::BIGINT AS net_quantity, sum(estimated_net_line_sales)::DOUBLE AS estimated_net_line_sales
FROM grouped JOIN names USING (store, group_sku)
GROUP BY ALL
