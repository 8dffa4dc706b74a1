-- with: downloads, facts, reports, refund_triangle
WITH aged AS (SELECT *, least((DATE '2026-05-11' - week) // 7, 12)::INT AS known_age FROM triangle),
factors AS (
    SELECT a.store, a.currency, a.age_weeks,
        sum(a.cumulative_refunds)::DOUBLE AS earlier, sum(b.cumulative_refunds)::DOUBLE AS later
    FROM aged a
    JOIN aged b ON b.store = a.store AND b.week = a.week AND b.currency IS NOT DISTINCT FROM a.currency
        AND b.age_weeks = a.age_weeks + 1
    WHERE a.known_age > a.age_weeks
    GROUP BY ALL
    HAVING earlier > 0 AND later > 0
)
SELECT a.store, a.week, a.currency, known_age, cumulative_refunds::DOUBLE AS known_refunds,
    coalesce(product(later / earlier ORDER BY f.age_weeks), 1) AS growth_factor,
    known_refunds * growth_factor AS expected_refunds
FROM aged a
LEFT JOIN factors f ON f.store = a.store AND f.currency IS NOT DISTINCT FROM a.currency AND f.age_weeks >= known_age
WHERE a.age_weeks = known_age
GROUP BY a.store, a.week, a.currency, known_age, cumulative_refunds
