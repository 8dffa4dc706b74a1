-- The documents under study: each message of the change feed, once.
docs AS MATERIALIZED (
    SELECT DISTINCT ON (update_id)
        update_id AS doc,
        * REPLACE (timezone('UTC', updated_at) AS updated_at, timezone('UTC', received_at) AS received_at)
    FROM order_updates
)
