-- with: feed, facts
WITH oldest AS (
    SELECT * FROM facts
    QUALIFY row_number() OVER (PARTITION BY store, order_id, topic ORDER BY updated_at, update_id) = 1
)
SELECT store, order_id, p.updated_at AS placed_at, w.updated_at AS withdrawn_at,
    (epoch_us(w.updated_at) - epoch_us(p.updated_at)) // 1000000 AS seconds_to_cancel,
    p.currency, p.gross_total::DOUBLE AS gross_total
FROM oldest p JOIN oldest w USING (store, order_id)
WHERE p.topic = 'created' AND w.topic = 'cancelled'
    AND w.updated_at BETWEEN p.updated_at AND p.updated_at + INTERVAL 24 HOUR
