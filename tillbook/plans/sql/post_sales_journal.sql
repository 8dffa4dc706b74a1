-- with: versions, current_versions, facts
WITH sales AS (
    SELECT doc, local_ts AS posted_at, unnest(['customers', 'goods', 'shipping', 'tax']) AS account,
        unnest([current_total + refund_amount, -subtotal_price, -shipping_amount, -total_tax]) AS amount
    FROM reported
),
postings AS (
    SELECT * FROM sales
    UNION ALL SELECT doc, posted_at, 'adjustments', -sum(amount) FROM sales GROUP BY doc, posted_at
    UNION ALL SELECT doc, coalesce(timezone('Europe/Paris', timezone('UTC', refunded_at)), local_ts),
        unnest(['refunds', 'customers']), unnest([amount, -amount])
    FROM reported JOIN payments USING (doc)
),
months AS (
    SELECT store, currency, account, date_trunc('month', posted_at)::DATE AS month_start,
        sum(if(amount > 0, amount, 0)) AS debit, sum(if(amount < 0, -amount, 0)) AS credit
    FROM postings JOIN reported USING (doc)
    WHERE amount <> 0
    GROUP BY ALL
)
SELECT store, currency, account, month_start, debit::DOUBLE AS debits, credit::DOUBLE AS credits,
    (sum(debit - credit) OVER (PARTITION BY store, currency, account ORDER BY month_start))::DOUBLE AS closing_balance
FROM months
