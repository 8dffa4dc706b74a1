-- with: downloads, facts, latest_downloads
SELECT
    store, week, currency,
    count(*) FILTER (kept) AS retained_documents,
    count(*) FILTER (NOT kept) AS surplus_documents,
    sum(if(kept, current_total, 0))::DOUBLE AS retained_net_sales,
    sum(if(kept, 0, current_total))::DOUBLE AS surplus_net_sales,
    sum(if(kept, refund_amount, 0))::DOUBLE AS retained_refunds,
    sum(if(kept, 0, refund_amount))::DOUBLE AS surplus_refunds
FROM (SELECT *, order_id IS NULL OR doc IN (SELECT doc FROM latest) AS kept FROM reported)
GROUP BY ALL
