-- The documents under study: the newest message of each order that is not deleted.
docs AS MATERIALIZED (
    SELECT update_id AS doc, *
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY store, id ORDER BY updated_at DESC, update_id DESC) = 1
        AND topic <> 'deleted'
)
