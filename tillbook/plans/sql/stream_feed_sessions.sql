-- with: feed
WITH spaced AS (
    SELECT store, received_at, update_id,
        epoch_us(received_at - lag(received_at) OVER (PARTITION BY store ORDER BY received_at, update_id)) AS pause
    FROM docs
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 7200000000) OVER (PARTITION BY store ORDER BY received_at, update_id) AS stretch
    FROM spaced
)
SELECT store, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS messages,
    max(pause) FILTER (pause > 7200000000) // 1000000 AS silence_before_seconds
FROM numbered
GROUP BY store, stretch
