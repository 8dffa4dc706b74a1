-- with: feed, facts
WITH marked AS (
    SELECT *, (topic = 'deleted', financial_status, is_cancelled, current_total, refund_amount) AS state FROM facts
),
starts AS (
    SELECT * FROM marked
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY store, order_id ORDER BY updated_at, update_id)
),
runs AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY store, order_id ORDER BY updated_at, update_id) AS valid_to
    FROM starts
)
SELECT store, order_id,
    row_number() OVER (PARTITION BY store, order_id ORDER BY updated_at, update_id)::INT AS period_number,
    updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current, financial_status, is_cancelled,
    current_total::DOUBLE AS current_total, refund_amount::DOUBLE AS refund_amount
FROM runs
WHERE topic <> 'deleted'
