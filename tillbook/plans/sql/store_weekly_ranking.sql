-- with: downloads, facts, reports
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY week, currency ORDER BY current_net_sales DESC)::INT AS sales_rank,
        sum(current_net_sales) OVER (PARTITION BY week, currency) AS market
    FROM summary
)
SELECT r.store, r.week, r.currency, r.current_net_sales::DOUBLE AS current_net_sales, r.sales_rank,
    CASE WHEN r.market > 0 THEN r.current_net_sales::DOUBLE / r.market::DOUBLE END AS sales_share,
    p.sales_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.store = r.store AND p.currency IS NOT DISTINCT FROM r.currency AND p.week = r.week - 7
