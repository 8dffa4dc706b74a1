-- with: pages
WITH sound AS (SELECT store, fetched_at, page FROM checked_pages WHERE is_sound AND copy_number = 1),
objects AS (
    SELECT store, fetched_at, 'order' AS object_level, unnest(page -> '$.orders[*]') AS object FROM sound
    UNION ALL SELECT store, fetched_at, 'line_item', unnest(page -> '$.orders[*].line_items[*]') FROM sound
    UNION ALL SELECT store, fetched_at, 'refund', unnest(page -> '$.orders[*].refunds[*]') FROM sound
    UNION ALL SELECT store, fetched_at, 'transaction', unnest(page -> '$.orders[*].refunds[*].transactions[*]')
    FROM sound
    UNION ALL SELECT store, fetched_at, 'refund_line_item',
        unnest(page -> '$.orders[*].refunds[*].refund_line_items[*]')
    FROM sound
),
declared(object_level, names) AS (
    VALUES
        ('order', [
            'id', 'name', 'created_at', 'cancelled_at', 'financial_status', 'currency',
            'total_price', 'current_total_price', 'subtotal_price', 'current_subtotal_price',
            'total_discounts', 'current_total_discounts', 'total_shipping_price_set',
            'current_total_tax', 'total_tax', 'line_items', 'refunds']),
        ('line_item', ['id', 'sku', 'title', 'variant_title', 'quantity', 'price', 'total_discount']),
        ('refund', ['id', 'created_at', 'note', 'transactions', 'refund_line_items']),
        ('transaction', ['id', 'kind', 'status', 'amount']),
        ('refund_line_item', ['line_item_id', 'quantity'])
)
SELECT
    object_level,
    entry.key AS key_name,
    CASE coalesce(json_type(entry.value), 'NULL')
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT store) AS store_count,
    timezone('UTC', min(fetched_at)) AS first_seen,
    timezone('UTC', max(fetched_at)) AS last_seen,
    bool_or(list_contains(names, entry.key)) AS is_declared
FROM (SELECT * EXCLUDE (object), unnest(map_entries(object::MAP(TEXT, JSON))) AS entry FROM objects)
JOIN declared USING (object_level)
GROUP BY ALL
