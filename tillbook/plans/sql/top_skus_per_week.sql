-- with: downloads, facts
WITH sold AS (
    SELECT store, week, currency, sku, sum(estimated_net_line_sales) AS sales, sum(net_quantity)::BIGINT AS net_quantity
    FROM lines WHERE sku <> '' GROUP BY ALL
)
SELECT store, week, currency, row_number() OVER (market ORDER BY sales DESC, sku)::INT AS sales_rank, sku,
    sales::DOUBLE AS estimated_net_line_sales, net_quantity,
    CASE WHEN sum(sales) OVER market > 0 THEN sales::DOUBLE / (sum(sales) OVER market)::DOUBLE END AS sales_share
FROM sold
WINDOW market AS (PARTITION BY store, week, currency)
QUALIFY sales_rank <= 10
