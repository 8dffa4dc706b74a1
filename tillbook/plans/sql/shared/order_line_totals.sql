-- Reported documents with the sums over their own lines.
with_lines AS (
    SELECT reported.*, coalesce(COLUMNS('^lines_'), 0)
    FROM reported
    LEFT JOIN (
        SELECT doc, sum(gross_line_sales) AS lines_gross, sum(line_discount) AS lines_discount,
            sum(discounted_line_sales) AS lines_discounted, sum(estimated_net_line_sales) AS lines_net,
            sum(net_quantity) AS lines_units, sum(greatest(refunded_quantity - gross_quantity, 0)) AS lines_excess
        FROM lines GROUP BY doc
    ) USING (doc)
)
