-- with: downloads, facts, order_line_totals
SELECT store, week, currency, order_id, check_name, gap::DOUBLE AS gap
FROM (
    SELECT
        *,
        unnest(['total_adds_up', 'lines_add_up', 'current_within_gross', 'refund_within_gross']) AS check_name,
        unnest([
            gross_total - subtotal_price - shipping_amount - total_tax,
            subtotal_price + total_discounts - lines_gross,
            current_total - gross_total,
            refund_amount - gross_total]) AS gap
    FROM with_lines
)
WHERE gap > 0 OR (gap < 0 AND check_name IN ('total_adds_up', 'lines_add_up'))
