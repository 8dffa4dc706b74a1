-- with: feed, facts
WITH placed AS (
    SELECT * FROM facts
    WHERE topic = 'created' AND received_at <= updated_at + INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY store, order_id ORDER BY updated_at, update_id) = 1
)
SELECT store, currency, time_bucket(INTERVAL 6 HOUR, updated_at) - to_hours(back) AS window_start,
    count(*) AS order_count, sum(gross_total)::DOUBLE AS gross_sales
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM placed)
GROUP BY ALL
