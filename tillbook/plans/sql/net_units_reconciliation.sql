-- with: downloads, facts, order_line_totals
WITH unmatched AS (
    SELECT r.doc, sum(units) AS units
    FROM returned r ANTI JOIN ordered o ON o.doc = r.doc AND o.line_item_id IS NOT DISTINCT FROM r.line_item_id
    GROUP BY ALL
)
SELECT
    store, week, currency,
    sum(net_items)::BIGINT AS order_net_units,
    sum(lines_units)::BIGINT AS line_net_units,
    order_net_units - line_net_units AS unit_difference,
    count(*) FILTER (net_items <> lines_units) AS differing_documents,
    coalesce(sum(unmatched.units), 0)::BIGINT AS unmatched_refund_units,
    sum(lines_excess)::BIGINT AS excess_refund_units
FROM with_lines LEFT JOIN unmatched USING (doc)
GROUP BY store, week, currency
