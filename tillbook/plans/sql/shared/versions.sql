-- Downloads and messages together; is_current marks each living order's newest version.
versions AS MATERIALIZED (
    SELECT
        row_number() OVER () AS doc,
        *,
        id IS NOT NULL AND topic IS DISTINCT FROM 'deleted' AND 1 = row_number() OVER (
            PARTITION BY store, id ORDER BY version_at DESC, origin = 'feed' DESC, update_id DESC
        ) AS is_current
    FROM (
        SELECT *, 'download' AS origin, timezone('UTC', fetched_at) AS version_at FROM order_docs
        UNION ALL BY NAME
        SELECT *, 'feed' AS origin, timezone('UTC', updated_at) AS version_at FROM order_updates
    )
)
