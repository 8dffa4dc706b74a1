-- with: downloads, facts
WITH weekly AS (
    SELECT store, currency, sku, week,
        first(unit_price ORDER BY line_count DESC, unit_price) AS price, sum(units) AS units
    FROM (
        SELECT store, currency, sku, week, unit_price, count(*) AS line_count, sum(gross_quantity) AS units
        FROM lines WHERE sku <> '' AND unit_price > 0 GROUP BY ALL
    )
    GROUP BY ALL
),
runs AS (
    SELECT store, currency, sku, price, min(week) AS first_week, max(week) AS last_week, sum(units) AS units
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store, currency, sku ORDER BY week)
            - row_number() OVER (PARTITION BY store, currency, sku, price ORDER BY week) AS run
        FROM weekly
    )
    GROUP BY store, currency, sku, price, run
)
SELECT store, currency, sku, first_week, last_week, price::DOUBLE AS unit_price,
    lag(price::DOUBLE) OVER (PARTITION BY store, currency, sku ORDER BY first_week) AS previous_price,
    units::BIGINT AS gross_quantity
FROM runs
