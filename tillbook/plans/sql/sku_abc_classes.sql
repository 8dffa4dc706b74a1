-- with: downloads, facts
WITH ranked AS (
    SELECT *, row_number() OVER (market ORDER BY sales DESC, sku) AS sales_rank,
        sum(sales) OVER (market ORDER BY sales DESC, sku) AS so_far, sum(sales) OVER market AS total
    FROM (SELECT store, currency, sku, sum(estimated_net_line_sales) AS sales FROM lines WHERE sku <> '' GROUP BY ALL)
    WHERE sales > 0
    WINDOW market AS (PARTITION BY store, currency)
)
SELECT store, currency, sku, sales::DOUBLE AS net_sales, sales_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN 5 * (so_far - sales) < 4 * total THEN 'A' WHEN 20 * (so_far - sales) < 19 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
