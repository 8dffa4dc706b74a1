-- with: downloads, facts
WITH current_downloads AS (
    SELECT * FROM reported
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store, order_id, if(order_id IS NULL, fetched_at, NULL) ORDER BY fetched_at DESC
    )
),
attempts AS (
    SELECT doc, refund_number, coalesce(lower(item.status), '') AS status, greatest(amount, 0) AS amount
    FROM raw_transactions JOIN numbers ON text IS NOT DISTINCT FROM item.amount
    WHERE lower(item.kind) = 'refund'
),
outcomes AS (
    SELECT
        doc, refund_number,
        sum(if(status = 'success', amount, 0)) AS paid,
        sum(if(status = 'pending', amount, 0)) AS pending,
        greatest(max(if(status IN ('failure', 'error'), amount, 0)) - paid - pending, 0) AS failed,
        sum(if(status IN ('success', 'pending', 'failure', 'error'), 0, amount)) AS unclear
    FROM attempts
    GROUP BY doc, refund_number
)
SELECT
    store, order_id, refund.id AS refund_id, current_downloads.week, currency,
    paid::DOUBLE AS amount_paid, pending::DOUBLE AS amount_pending, failed::DOUBLE AS amount_failed,
    (pending + failed)::DOUBLE AS amount_owed, unclear::DOUBLE AS amount_unclear,
    (epoch_us(fetched_at) - epoch_us(times.utc)) // 86400000000 AS days_open
FROM current_downloads
JOIN raw_refunds USING (doc)
JOIN outcomes USING (doc, refund_number)
JOIN times ON times.text IS NOT DISTINCT FROM refund.created_at
WHERE pending + failed + unclear > 0
