-- with: downloads, facts
SELECT store, order_id, gross_total::DOUBLE AS gross_total, refund_amount::DOUBLE AS refund_amount, is_fully_refunded
FROM facts
