-- The latest reported download of each order that has an id.
latest AS (
    SELECT * FROM reported WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, order_id ORDER BY fetched_at DESC) = 1
)
