-- with: downloads, facts
SELECT store, currency, financial_status, is_cancelled, is_fully_refunded, is_zero_current_total,
    count(*) AS documents, sum(gross_total)::DOUBLE AS gross_sales,
    sum(current_total)::DOUBLE AS current_net_sales, sum(refund_amount)::DOUBLE AS refunds
FROM reported
GROUP BY ALL
