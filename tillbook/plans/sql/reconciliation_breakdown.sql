-- with: downloads, facts, order_line_totals
SELECT store, week, currency, COLUMNS('^(difference|from_)')::DOUBLE
FROM (
    SELECT
        store, week, currency,
        sum(current_total) - sum(lines_net) AS difference,
        sum(shipping_amount) AS from_shipping,
        sum(current_total_tax) AS from_tax,
        sum(lines_discount) - sum(total_discounts) AS from_order_discounts,
        sum(lines_discounted) - sum(lines_net) - sum(subtotal_price) + sum(current_subtotal_price)
            AS from_unallocated_refunds,
        difference - from_shipping - from_tax - from_order_discounts - from_unallocated_refunds AS from_other
    FROM with_lines
    GROUP BY store, week, currency
)
