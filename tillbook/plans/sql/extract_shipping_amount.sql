-- with: downloads, facts
SELECT store, order_id, total_shipping_price_set, shipping_amount::DOUBLE AS shipping_amount
FROM facts
