-- with: downloads, facts
SELECT
    store, field_name,
    count(*) AS total_values,
    count(*) FILTER (v.text IS NULL OR v.text = '') AS missing_values,
    count(*) FILTER (v.text <> '' AND readable IS NULL) AS unreadable_values,
    count(*) FILTER (readable = 0) AS zero_values,
    count(*) FILTER (readable < 0) AS negative_values
FROM (
    SELECT * FROM raw_totals WHERE field_name <> 'shipping'
    UNION ALL SELECT doc, 'line_price', item.price FROM raw_lines
    UNION ALL SELECT doc, 'line_total_discount', item.total_discount FROM raw_lines
    UNION ALL SELECT doc, 'transaction_amount', item.amount FROM raw_transactions
) v
JOIN docs USING (doc)
JOIN numbers ON numbers.text IS NOT DISTINCT FROM v.text
GROUP BY ALL
