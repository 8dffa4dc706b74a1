-- with: downloads, facts
SELECT store, week, currency, order_id, refund_id, transaction_id, amount::DOUBLE AS amount
FROM reported JOIN payments USING (doc)
