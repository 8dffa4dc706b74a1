-- with: downloads, facts, reports, weeks
WITH series AS (
    SELECT k.store, k.week, k.currency, coalesce(current_net_sales, 0) AS sales
    FROM (SELECT store, currency, unnest((SELECT mondays FROM weeks)) AS week FROM summary GROUP BY store, currency) k
    LEFT JOIN summary s ON s.store = k.store AND s.week = k.week AND s.currency IS NOT DISTINCT FROM k.currency
)
SELECT
    store, week, currency, sales::DOUBLE AS current_net_sales,
    (sales - lag(sales) OVER along)::DOUBLE AS weekly_change,
    CASE WHEN lag(sales) OVER along > 0 THEN weekly_change / (lag(sales) OVER along)::DOUBLE END AS weekly_growth,
    (lag(sales, 52) OVER along)::DOUBLE AS year_ago_sales,
    (sales + lag(sales, 1) OVER along + lag(sales, 2) OVER along + lag(sales, 3) OVER along)::DOUBLE / 4
        AS moving_average,
    (sum(sales) OVER along)::DOUBLE AS running_sales
FROM series
WINDOW along AS (PARTITION BY store, currency ORDER BY week)
