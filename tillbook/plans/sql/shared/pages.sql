-- Pages with their soundness, incomplete pulls, and the documents of the sound pages.
checked_pages AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY response_id) AS copy_number,
        coalesce(
            json_type(page) = 'OBJECT'
            AND list_has_all(['ARRAY', 'NULL'], flatten([
                [json_type(page, '$.orders')],
                json_type(page, '$.orders[*].line_items'),
                json_type(page, '$.orders[*].refunds'),
                json_type(page, '$.orders[*].refunds[*].transactions'),
                json_type(page, '$.orders[*].refunds[*].refund_line_items')]))
            AND list_has_all(['OBJECT', 'NULL'], flatten([
                json_type(page, '$.orders[*]'),
                json_type(page, '$.orders[*].line_items[*]'),
                json_type(page, '$.orders[*].refunds[*]'),
                json_type(page, '$.orders[*].refunds[*].transactions[*]'),
                json_type(page, '$.orders[*].refunds[*].refund_line_items[*]')]))
            AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], flatten([
                json_type(page, '$.orders[*].id'),
                json_type(page, '$.orders[*].line_items[*].id'),
                json_type(page, '$.orders[*].refunds[*].id'),
                json_type(page, '$.orders[*].refunds[*].transactions[*].id'),
                json_type(page, '$.orders[*].refunds[*].refund_line_items[*].line_item_id')])),
            false) AS is_sound
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM order_pages WHERE http_status = 200)
),
incomplete AS (
    SELECT DISTINCT store, pull_id
    FROM (
        SELECT store, pull_id, NULL AS token FROM order_pages
        UNION
        SELECT store, pull_id, next_token FROM checked_pages
        EXCEPT
        SELECT store, pull_id, page_token FROM checked_pages
    )
),
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, store, copy_number, entry.*
    FROM (
        SELECT store, copy_number, unnest(from_json(page -> '$.orders', '[{
            "id": "BIGINT", "name": "TEXT", "created_at": "TEXT", "cancelled_at": "TEXT",
            "financial_status": "TEXT", "currency": "TEXT", "total_price": "TEXT", "current_total_price": "TEXT",
            "subtotal_price": "TEXT", "current_subtotal_price": "TEXT",
            "total_discounts": "TEXT", "current_total_discounts": "TEXT",
            "total_shipping_price_set": "TEXT", "current_total_tax": "TEXT", "total_tax": "TEXT",
            "line_items": [{"id": "BIGINT", "sku": "TEXT", "title": "TEXT", "variant_title": "TEXT",
                "quantity": "TEXT", "price": "TEXT", "total_discount": "TEXT"}],
            "refunds": [{"id": "BIGINT", "created_at": "TEXT", "note": "TEXT",
                "transactions": [{"id": "BIGINT", "kind": "TEXT", "status": "TEXT", "amount": "TEXT"}],
                "refund_line_items": [{"line_item_id": "BIGINT", "quantity": "TEXT"}]}]}]')) AS entry
        FROM checked_pages
        WHERE is_sound
    )
)
