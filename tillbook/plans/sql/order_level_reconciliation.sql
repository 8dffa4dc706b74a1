-- with: downloads, facts, order_line_totals
SELECT store, week, currency, order_id, current_total::DOUBLE AS current_total, lines_net::DOUBLE AS line_net_sales,
    (current_total - lines_net)::DOUBLE AS difference,
    (current_total - lines_net - shipping_amount - current_total_tax)::DOUBLE AS beyond_shipping_and_tax
FROM with_lines
WHERE current_total - lines_net <> 0
