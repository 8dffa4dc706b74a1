-- with: downloads, facts
SELECT store, order_id, refund_amount::DOUBLE AS refund_amount
FROM facts
