-- with: downloads, facts
SELECT *, returned_quantity / gross_quantity AS refund_rate,
    sum(returned_quantity) OVER product / sum(gross_quantity) OVER product AS product_refund_rate,
    gross_quantity / sum(gross_quantity) OVER product AS unit_share
FROM (
    SELECT store, product_title, variant_title, sum(gross_quantity)::BIGINT AS gross_quantity,
        sum(gross_quantity - net_quantity)::BIGINT AS returned_quantity
    FROM lines WHERE lines.gross_quantity > 0 AND NOT is_cancelled GROUP BY ALL
)
WINDOW product AS (PARTITION BY store, product_title)
