WITH statuses AS (
    SELECT DISTINCT store, id, updated_at, update_id, financial_status AS status
    FROM order_updates
    WHERE topic <> 'deleted' AND financial_status IS NOT NULL
),
starts AS (
    SELECT * FROM statuses
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY store, id ORDER BY updated_at, update_id)
),
moves AS (
    SELECT store, id, lag(status) OVER life AS from_status, status AS to_status,
        (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER life)) // 1000000 AS wait
    FROM starts
    WINDOW life AS (PARTITION BY store, id ORDER BY updated_at, update_id)
)
SELECT store, from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS order_count,
    median(wait)::DOUBLE AS median_wait_seconds, max(wait) AS max_wait_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
