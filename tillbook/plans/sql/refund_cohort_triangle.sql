-- with: downloads, facts, reports, refund_triangle
SELECT store, week, currency, age_weeks, cumulative_refunds::DOUBLE AS cumulative_refunds,
    CASE WHEN gross_sales > 0 THEN cumulative_refunds::DOUBLE / gross_sales::DOUBLE END AS refunded_share
FROM triangle
