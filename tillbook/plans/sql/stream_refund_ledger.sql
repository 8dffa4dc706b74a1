-- with: feed, facts
SELECT store, order_id, transaction_id, refund_id, updated_at AS booked_at, currency, amount::DOUBLE AS amount
FROM facts JOIN payments USING (doc)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store, order_id, transaction_id ORDER BY updated_at, update_id, refund_number, place
) = 1
