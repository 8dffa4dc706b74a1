-- with: downloads, facts
WITH months AS (
    SELECT (store, currency) AS market, sku, date_trunc('month', local_ts)::DATE AS month_start,
        sum(gross_quantity) AS units, (sum(discounted_line_sales) * 1000000)::HUGEINT AS sales
    FROM lines WHERE gross_quantity > 0 GROUP BY ALL
),
paired AS (
    SELECT *, sign(old_sales) * ((2 * abs(old_sales) * units + old_units) // (2 * old_units)) AS expected
    FROM months
    FULL JOIN (
        SELECT market, sku, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
            units AS old_units, sales AS old_sales
        FROM months
    ) USING (market, sku, month_start)
),
millionths AS (
    SELECT market, month_start, sum(old_sales) AS previous_sales, sum(sales) AS month_sales,
        sum(expected - old_sales) AS volume_effect, sum(sales - expected) AS price_effect,
        sum(sales) FILTER (old_units IS NULL) AS new_effect, -sum(old_sales) FILTER (units IS NULL) AS lost_effect
    FROM paired
    WHERE month_start BETWEEN '2025-02-01' AND '2026-05-01'
    GROUP BY ALL
)
SELECT market[1] AS store, market[2] AS currency, month_start, coalesce(COLUMNS('_sales|_effect'), 0) / 1e6
FROM millionths
