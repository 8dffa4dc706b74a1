-- with: newest_messages, facts
SELECT store, order_id, update_id, timezone('UTC', updated_at) AS updated_at, topic, financial_status, currency,
    is_net_order, current_total::DOUBLE AS current_total, refund_amount::DOUBLE AS refund_amount
FROM facts
