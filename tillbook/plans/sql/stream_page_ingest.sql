-- with: pages, facts, order_line_totals
SELECT store, week, currency, count(*) AS order_rows, sum(current_total)::DOUBLE AS current_net_sales,
    sum(refund_amount)::DOUBLE AS refunds, sum(line_count)::BIGINT AS line_rows,
    sum(lines_net)::DOUBLE AS estimated_net_line_sales
FROM with_lines
WHERE copy_number = 1
GROUP BY ALL
