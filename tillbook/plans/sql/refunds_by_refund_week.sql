-- with: downloads, facts
WITH paid AS (SELECT * FROM reported JOIN payments USING (doc))
SELECT store, week, currency, sum(by_order)::DOUBLE AS by_order_week, sum(by_refund)::DOUBLE AS by_refund_week,
    sum(by_refund - by_order)::DOUBLE AS timing_difference
FROM (
    SELECT store, week, currency, amount AS by_order, 0 AS by_refund FROM paid
    UNION ALL SELECT store, refund_week, currency, 0, amount FROM paid
)
GROUP BY ALL
