-- with: downloads, facts
WITH quotes AS (
    SELECT *, try_cast(nullif(
        regexp_extract(eur_per_unit, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '') AS DECIMAL(14, 8)) AS rate
    FROM exchange_rates
),
rated AS (
    SELECT *, if(currency = 'EUR', 1.0, (
        SELECT rate FROM quotes q
        WHERE q.currency = reported.currency AND rate > 0 AND rate_date <= local_ts::DATE
        ORDER BY rate_date DESC, rate_id DESC LIMIT 1
    )) AS rate
    FROM reported
)
SELECT
    store, week,
    count(rate) AS converted_orders,
    count(*) - count(rate) AS unconverted_orders,
    count(rate) FILTER (is_net_order) AS converted_net_orders,
    coalesce(sum(round(gross_total * rate, 4)), 0)::DOUBLE AS gross_sales_eur,
    coalesce(sum(round(current_total * rate, 4)), 0)::DOUBLE AS current_net_sales_eur,
    coalesce(sum(round(refund_amount * rate, 4)), 0)::DOUBLE AS refunds_eur
FROM rated
GROUP BY GROUPING SETS ((store, week), (week))
