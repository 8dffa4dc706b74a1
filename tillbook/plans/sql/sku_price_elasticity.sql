-- with: downloads, facts
WITH weekly AS (
    SELECT store, currency, sku, week,
        first(unit_price ORDER BY line_count DESC, unit_price) AS price, sum(units) AS units
    FROM (
        SELECT store, currency, sku, week, unit_price, count(*) AS line_count, sum(gross_quantity) AS units
        FROM lines WHERE sku <> '' AND unit_price > 0 AND gross_quantity > 0 GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT store, currency, sku, count(*)::INT AS week_count,
    min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price,
    round(regr_slope(ln(share), ln(price)), 6) + 0 AS elasticity,
    round(regr_intercept(ln(share), ln(price)), 6) + 0 AS intercept
FROM (SELECT *, units / sum(units) OVER (PARTITION BY store, currency, week) AS share FROM weekly)
GROUP BY store, currency, sku
HAVING week_count >= 4 AND 20 * max(price) >= 21 * min(price)
