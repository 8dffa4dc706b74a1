-- The documents under study: everything that was downloaded.
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM order_docs
)
