-- with: downloads, facts, latest_downloads
WITH baskets AS (
    SELECT doc, list((sku, gross_quantity) ORDER BY sku, gross_quantity) AS basket FROM lines GROUP BY doc
),
neighbours AS (
    SELECT *, lag(order_id) OVER alike AS previous_order_id,
        epoch_us(created_ts) - epoch_us(lag(created_ts) OVER alike) AS micros
    FROM latest JOIN baskets USING (doc)
    WINDOW alike AS (PARTITION BY store, currency, gross_total, basket ORDER BY created_ts, order_id)
)
SELECT store, order_id, previous_order_id, micros // 1000000 AS seconds_apart,
    currency, gross_total::DOUBLE AS gross_total
FROM neighbours
WHERE micros <= 600 * 1000000
