-- with: downloads, facts
WITH weights AS (
    SELECT doc, sku, (abs(current_total) * 10000)::HUGEINT AS ticks,
        (sum(estimated_net_line_sales) * 1000000)::HUGEINT AS weight
    FROM lines
    GROUP BY doc, sku, current_total
    HAVING weight > 0
),
floored AS (
    SELECT *, ticks * weight // sum(weight) OVER whole AS share, ticks * weight % sum(weight) OVER whole AS remainder
    FROM weights
    WINDOW whole AS (PARTITION BY doc)
),
shares AS (
    SELECT doc, sku, share + (
        row_number() OVER (PARTITION BY doc ORDER BY remainder DESC, sku) <= ticks - sum(share) OVER (PARTITION BY doc)
    )::INT AS ticks
    FROM floored
)
SELECT store, week, currency, sku,
    sum(coalesce(sign(current_total) * ticks::DECIMAL(38, 0) * 0.0001, current_total))::DOUBLE AS allocated_sales
FROM reported LEFT JOIN shares USING (doc)
GROUP BY ALL
