SELECT store, * EXCLUDE (store, fetched_at)
    REPLACE (to_json(line_items)::TEXT AS line_items, to_json(refunds)::TEXT AS refunds)
FROM order_docs
