-- with: downloads, facts
SELECT store, week, currency, sum(estimated_net_line_sales)::DOUBLE AS sku_estimated_net_line_sales,
    sum(discounted_line_sales)::DOUBLE AS sku_discounted_line_sales
FROM lines
GROUP BY ALL
