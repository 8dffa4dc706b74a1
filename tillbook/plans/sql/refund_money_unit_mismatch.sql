-- with: downloads, facts
WITH entries AS (
    SELECT doc, coalesce(paid, 0) AS money, coalesce(taken, 0) AS units
    FROM raw_refunds
    LEFT JOIN (SELECT doc, refund_number, sum(amount) AS paid FROM payments GROUP BY ALL) USING (doc, refund_number)
    LEFT JOIN (SELECT doc, refund_number, sum(units) AS taken FROM returned GROUP BY ALL) USING (doc, refund_number)
)
SELECT
    store, week, currency,
    CASE
        WHEN money > 0 AND units > 0 THEN 'both' WHEN money > 0 THEN 'money_only' WHEN units > 0 THEN 'units_only'
        ELSE 'neither'
    END AS refund_class,
    count(*) AS refund_count, sum(money)::DOUBLE AS refund_amount, sum(units)::BIGINT AS refunded_items
FROM reported JOIN entries USING (doc)
GROUP BY ALL
