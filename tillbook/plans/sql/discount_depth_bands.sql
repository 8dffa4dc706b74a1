-- with: downloads, facts
SELECT
    store, currency,
    CASE
        WHEN gross_line_sales <= 0 THEN 'no_value'
        WHEN line_discount <= 0 THEN 'none'
        WHEN 10 * line_discount <= gross_line_sales THEN 'up_to_10'
        WHEN 4 * line_discount <= gross_line_sales THEN 'up_to_25'
        WHEN 2 * line_discount <= gross_line_sales THEN 'up_to_50'
        WHEN line_discount <= gross_line_sales THEN 'up_to_100'
        ELSE 'over_100'
    END AS band,
    count(*) AS line_count,
    sum(COLUMNS('(gross|refunded)_quantity'))::BIGINT,
    sum(gross_line_sales)::DOUBLE AS gross_line_sales,
    sum(COLUMNS('line_discount|estimated_net_line_sales'))::DOUBLE
FROM lines
GROUP BY ALL
