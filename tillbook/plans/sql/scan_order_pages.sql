-- with: pages, facts
SELECT store, order_id, order_name, created_at, currency,
    gross_total::DOUBLE AS gross_total, shipping_amount::DOUBLE AS shipping_amount, line_count, refund_count
FROM facts
