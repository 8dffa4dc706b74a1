-- with: downloads, facts
SELECT
    store,
    bool_or(output_name IS NOT NULL) AS is_listed,
    count(doc) AS documents,
    count(*) FILTER (NOT is_valid) AS invalid_documents,
    count(*) FILTER (is_valid AND local_ts < '2025-01-01 00:00:00') AS before_range,
    count(*) FILTER (is_valid AND local_ts > '2026-05-17 23:59:59') AS after_range,
    count(*) FILTER (is_reported) AS reported_documents,
    min(created_ts) FILTER (is_reported) AS first_created,
    max(created_ts) FILTER (is_reported) AS last_created
FROM stores FULL JOIN facts USING (store)
GROUP BY ALL
