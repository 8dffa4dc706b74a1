WITH distinct_messages AS (
    SELECT store, id, update_id, updated_at, received_at, count(*) AS copies,
        (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS delay
    FROM order_updates
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        EXISTS (
            FROM distinct_messages n
            WHERE n.store = m.store AND n.id = m.id AND n.received_at < m.received_at
                AND (n.updated_at, n.update_id) > (m.updated_at, m.update_id)
        ) AS is_overtaken,
        100 * count(*) OVER (PARTITION BY store ORDER BY delay) >= 99 * count(*) OVER (PARTITION BY store) AS is_tail
    FROM distinct_messages m
)
SELECT store, count(*) AS messages, sum(copies - 1)::BIGINT AS surplus_copies,
    count(*) FILTER (delay > 3600) AS over_one_hour, count(*) FILTER (delay > 172800) AS over_two_days,
    count(*) FILTER (is_overtaken) AS overtaken,
    min(delay) FILTER (is_tail) AS p99_delay_seconds, max(delay) AS max_delay_seconds
FROM judged
GROUP BY store
