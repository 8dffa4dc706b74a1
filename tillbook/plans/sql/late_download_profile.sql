-- with: downloads, facts
SELECT
    store, week,
    count(*) AS orders,
    count(*) FILTER (arrived >= week + 7 + 7) AS missing_after_7_days,
    count(*) FILTER (arrived >= week + 7 + 30) AS missing_after_30_days,
    count(*) FILTER (arrived >= week + 7 + 60) AS missing_after_60_days,
    count(*) FILTER (arrived >= week + 7 + 90) AS missing_after_90_days,
    greatest(max(arrived)::DATE - (week + 6), 0)::INT AS complete_after_days
FROM (
    SELECT store, week, timezone('Europe/Paris', timezone('UTC', min(fetched_at))) AS arrived
    FROM reported
    WHERE order_id IS NOT NULL
    GROUP BY store, week, order_id
)
GROUP BY store, week
