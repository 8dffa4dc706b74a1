-- with: versions, all_versions, facts
WITH known AS (
    SELECT store, try_cast(digits AS BIGINT) AS number, min(created_ts) AS created_ts
    FROM (SELECT store, regexp_extract(name, '[0-9]+$') AS digits, created_ts FROM facts)
    WHERE length(digits) BETWEEN 1 AND 18 AND created_ts IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT store, number, created_ts AS since, lead(created_ts) OVER by_number AS until,
        lead(number) OVER by_number - number - 1 AS missing
    FROM known
    WINDOW by_number AS (PARTITION BY store ORDER BY number)
    QUALIFY missing > 0 AND until >= since
),
marked AS (
    SELECT *, coalesce(since > max(until) OVER (
        PARTITION BY store ORDER BY since, number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM gaps
),
windows AS (
    SELECT store, min(since) AS created_at_min, max(until) AS created_at_max, sum(missing)::BIGINT AS missing_orders
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY store ORDER BY since, number) AS window_number FROM marked)
    GROUP BY store, window_number
)
SELECT *, (
    SELECT count(*) FROM known WHERE known.store = windows.store AND created_ts BETWEEN created_at_min AND created_at_max
) AS known_orders
FROM windows
