-- with: feed, facts
WITH known AS (
    SELECT facts.*, closing::DATE AS closing_date
    FROM facts
    JOIN generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) closings(closing)
        ON received_at < timezone('UTC', timezone('Europe/Paris', closing))
    QUALIFY row_number() OVER (PARTITION BY store, order_id, closing ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT store, currency, closing_date, date_trunc('month', local_ts)::DATE AS sales_month,
    count(*) AS known_orders, count(*) FILTER (is_net_order) AS net_orders,
    sum(current_total)::DOUBLE AS current_net_sales, sum(refund_amount)::DOUBLE AS refunds
FROM known
WHERE is_reported AND topic <> 'deleted'
GROUP BY ALL
