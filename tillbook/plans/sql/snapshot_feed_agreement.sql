-- with: versions, all_versions, facts
WITH states AS (SELECT *, (financial_status, is_cancelled, current_total, refund_amount) AS state FROM facts),
downloaded AS (
    SELECT * FROM states WHERE origin = 'download'
    QUALIFY row_number() OVER (PARTITION BY store, order_id ORDER BY version_at DESC) = 1
),
said AS (
    SELECT f.* FROM states f JOIN downloaded d USING (store, order_id)
    WHERE f.origin = 'feed' AND f.version_at <= d.version_at
    QUALIFY row_number() OVER (PARTITION BY store, order_id ORDER BY f.version_at DESC, f.update_id DESC) = 1
)
SELECT
    store, order_id,
    CASE
        WHEN d.doc IS NULL THEN 'never_downloaded'
        WHEN s.doc IS NULL THEN 'no_earlier_version'
        WHEN s.topic = 'deleted' THEN 'deleted'
        WHEN s.state IS NOT DISTINCT FROM d.state THEN 'agrees'
        ELSE 'differs'
    END AS verdict,
    d.version_at AS fetched_at, s.update_id
FROM (SELECT DISTINCT store, id AS order_id FROM order_updates)
LEFT JOIN downloaded d USING (store, order_id)
LEFT JOIN said s USING (store, order_id)
