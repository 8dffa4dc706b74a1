-- with: downloads, facts, latest_downloads
WITH durations AS (
    SELECT store, event IS NOT NULL AS is_event,
        greatest((epoch_us(coalesce(event, fetched_at)) - epoch_us(created_ts)) // 86400000000, 0)::INT AS age_days
    FROM latest LEFT JOIN (SELECT doc, min(refunded_at) AS event FROM payments GROUP BY doc) USING (doc)
),
steps AS (
    SELECT store, age_days,
        (SELECT count(*) FROM durations r WHERE r.store = d.store AND r.age_days >= d.age_days) AS at_risk,
        count(*) AS refunded_orders
    FROM durations d
    WHERE is_event
    GROUP BY store, age_days
)
SELECT *, product(1 - refunded_orders / at_risk) OVER (PARTITION BY store ORDER BY age_days) AS unrefunded_share
FROM steps
