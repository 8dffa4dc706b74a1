-- with: versions
WITH placed AS (
    SELECT
        store, origin, id,
        date_trunc('month', timezone('Europe/Paris', timezone('UTC', version_at)))::DATE AS version_month,
        version_at < '2026-02-28 23:00:00' AS is_early,
        dense_rank() OVER (
            PARTITION BY store, id, is_early ORDER BY version_at DESC, origin = 'feed' DESC, update_id DESC) AS recency,
        row_number() OVER (PARTITION BY store, id, origin, version_at, update_id) AS copy_number
    FROM versions
)
SELECT
    store, origin, version_month,
    count(*) AS rows_before,
    count(id) FILTER (copy_number > 1) AS copies_removed,
    count(id) FILTER (copy_number = 1 AND is_early AND recency > 1) AS versions_expired,
    count(*) FILTER (id IS NULL OR copy_number = 1 AND (NOT is_early OR recency = 1)) AS rows_kept
FROM placed
GROUP BY ALL
