-- The nested lists of docs as flat tables.
raw_lines AS (SELECT doc, generate_subscripts(line_items, 1) AS line_number, unnest(line_items) AS item FROM docs),
raw_refunds AS (SELECT doc, generate_subscripts(refunds, 1) AS refund_number, unnest(refunds) AS refund FROM docs),
raw_transactions AS (
    SELECT doc, refund_number, generate_subscripts(refund.transactions, 1) AS place, unnest(refund.transactions) AS item
    FROM raw_refunds
),
raw_returns AS (SELECT doc, refund_number, unnest(refund.refund_line_items) AS item FROM raw_refunds),
raw_totals AS (
    SELECT doc, field_name, text
    FROM (
        SELECT doc, COLUMNS('^(current_)?(total_price|subtotal_price|total_discounts|total_tax)$'),
            try_cast(total_shipping_price_set AS JSON) ->> '$.shop_money.amount' AS shipping
        FROM docs
    ) UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE doc)))
),
-- What each distinct text means as a number or a time; null where it is unreadable.
numbers AS MATERIALIZED (
    SELECT
        text,
        try_cast(digits AS DECIMAL(18, 4))::DECIMAL(38, 4) AS readable,
        coalesce(readable, 0) AS amount,
        CASE
            WHEN coalesce(text, '') = '' THEN 0
            WHEN abs(try_cast(digits AS DOUBLE)) < 2147483648 THEN trunc(try_cast(digits AS DOUBLE))::BIGINT
        END AS units
    FROM (
        SELECT text, nullif(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '') AS digits
        FROM (
            SELECT text FROM raw_totals
            UNION SELECT unnest([item.quantity, item.price, item.total_discount]) FROM raw_lines
            UNION SELECT item.amount FROM raw_transactions
            UNION SELECT item.quantity FROM raw_returns
        )
    )
),
times AS MATERIALIZED (
    SELECT
        text,
        try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
            if(part.sign = '-', -1, 1) * (try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT)), 0)) AS utc,
        timezone('Europe/Paris', timezone('UTC', utc)) AS paris,
        date_trunc('week', paris)::DATE AS week
    FROM (
        SELECT text, regexp_extract(
            regexp_replace(trim(text, ' '), '^(.{10})$', '\1 00:00:00'),
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS part
        FROM (SELECT created_at AS text FROM docs UNION SELECT refund.created_at FROM raw_refunds)
    )
),
ordered AS (
    SELECT
        doc, line_number::INT AS line_number, item.id AS line_item_id, item.quantity,
        coalesce(item.sku, '') AS sku,
        coalesce(item.title, '') AS product_title,
        coalesce(item.variant_title, '') AS variant_title,
        q.units AS gross_quantity, p.amount AS unit_price, d.amount AS line_discount
    FROM raw_lines
    JOIN numbers q ON q.text IS NOT DISTINCT FROM item.quantity
    JOIN numbers p ON p.text IS NOT DISTINCT FROM item.price
    JOIN numbers d ON d.text IS NOT DISTINCT FROM item.total_discount
),
returned AS (
    SELECT doc, refund_number, item.line_item_id, units
    FROM raw_returns JOIN numbers ON text IS NOT DISTINCT FROM item.quantity
),
payments AS (
    SELECT doc, refund_number, place, refund.id AS refund_id, item.id AS transaction_id, numbers.amount,
        times.utc AS refunded_at, times.week AS refund_week
    FROM raw_transactions
    JOIN raw_refunds USING (doc, refund_number)
    JOIN numbers ON numbers.text IS NOT DISTINCT FROM item.amount
    JOIN times ON times.text IS NOT DISTINCT FROM refund.created_at
    WHERE lower(item.kind) = 'refund' AND lower(item.status) = 'success'
),
totals AS (
    SELECT doc, map(list(field_name ORDER BY field_name), list(amount ORDER BY field_name)) AS total
    FROM raw_totals JOIN numbers ON numbers.text IS NOT DISTINCT FROM raw_totals.text
    GROUP BY doc
),
-- One row per document, whatever its date or validity.
facts AS MATERIALIZED (
    SELECT
        docs.* EXCLUDE (line_items, refunds) REPLACE (
            total['subtotal_price'] AS subtotal_price, total['current_subtotal_price'] AS current_subtotal_price,
            total['total_discounts'] AS total_discounts, total['current_total_discounts'] AS current_total_discounts,
            total['total_tax'] AS total_tax, total['current_total_tax'] AS current_total_tax),
        id AS order_id, name AS order_name,
        times.utc AS created_ts, times.paris AS local_ts, times.week,
        strftime(times.paris, '%Y-%m-%d %H:%M:%S') AS created_at_paris,
        total['total_price'] AS gross_total, total['current_total_price'] AS current_total,
        total['shipping'] AS shipping_amount,
        coalesce(paid.amount, 0) AS refund_amount,
        coalesce(len(line_items), 0)::INT AS line_count, coalesce(len(refunds), 0)::INT AS refund_count,
        coalesce(sold.units, 0)::BIGINT AS gross_items, coalesce(back.units, 0)::BIGINT AS refunded_items,
        greatest(gross_items - refunded_items, 0) AS net_items,
        coalesce(sold.bad, 0) AS bad_line_quantities, coalesce(back.bad, 0) AS bad_refund_quantities,
        created_ts IS NOT NULL AND bad_line_quantities + bad_refund_quantities = 0 AS is_valid,
        is_valid AND created_ts BETWEEN '2024-12-31 23:00:00' AND '2026-05-17 21:59:59' AS is_reported,
        coalesce(cancelled_at <> '', false) AS is_cancelled,
        gross_total > 0 AND refund_amount >= gross_total AS is_fully_refunded,
        current_total <= 0 AS is_zero_current_total,
        NOT is_cancelled AND NOT is_fully_refunded AND NOT is_zero_current_total AS is_net_order
    FROM docs
    JOIN totals USING (doc)
    JOIN times ON times.text IS NOT DISTINCT FROM created_at
    LEFT JOIN (SELECT doc, sum(amount) AS amount FROM payments GROUP BY doc) paid USING (doc)
    LEFT JOIN (
        SELECT doc, sum(gross_quantity) AS units, count(*) - count(gross_quantity) AS bad FROM ordered GROUP BY doc
    ) sold USING (doc)
    LEFT JOIN (
        SELECT doc, sum(units) AS units, count(*) - count(units) AS bad FROM returned GROUP BY doc
    ) back USING (doc)
),
reported AS (SELECT * FROM facts WHERE is_reported),
-- One row per line of a reported document. DuckDB divides decimals as doubles, so prorate in whole millionths.
lines AS MATERIALIZED (
    SELECT
        reported.*,
        ordered.* EXCLUDE (doc),
        coalesce(back.units, 0)::BIGINT AS refunded_quantity,
        greatest(gross_quantity - refunded_quantity, 0) AS net_quantity,
        gross_quantity * unit_price AS gross_line_sales,
        gross_line_sales - line_discount AS discounted_line_sales,
        (discounted_line_sales * 1000000)::HUGEINT * net_quantity AS millionths,
        if(gross_quantity > 0, sign(millionths) * ((2 * abs(millionths) + gross_quantity) // (2 * gross_quantity)), 0)
            ::DECIMAL(38, 0) * 0.000001 AS estimated_net_line_sales
    FROM reported
    JOIN ordered USING (doc)
    LEFT JOIN (SELECT doc, line_item_id, sum(units) AS units FROM returned GROUP BY ALL) back
        ON back.doc = ordered.doc AND back.line_item_id IS NOT DISTINCT FROM ordered.line_item_id
)
