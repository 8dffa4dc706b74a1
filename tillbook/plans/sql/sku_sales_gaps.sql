-- with: downloads, facts
WITH selling AS (
    SELECT store, sku, week, sum(gross_quantity) AS units FROM lines WHERE sku <> '' AND gross_quantity > 0 GROUP BY ALL
),
gaps AS (
    SELECT store, sku, week + 7 AS first_week, lead(week) OVER (PARTITION BY store, sku ORDER BY week) - 7 AS last_week,
        ((last_week - first_week) // 7 + 1)::INT AS gap_weeks
    FROM selling
)
SELECT gaps.*, sum(units)::BIGINT AS prior_units, prior_units * gap_weeks / 8 AS missed_units
FROM gaps JOIN selling USING (store, sku)
WHERE gap_weeks >= 3 AND week BETWEEN first_week - 56 AND first_week - 7
GROUP BY store, sku, first_week, last_week, gap_weeks
HAVING prior_units >= 8
