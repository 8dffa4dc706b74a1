-- Reported documents with their creation time on the store's own clock.
clocked AS (
    SELECT reported.*, timezone(coalesce(time_zone, 'Europe/Paris'), timezone('UTC', created_ts)) AS store_ts
    FROM reported
    LEFT JOIN (SELECT * FROM stores WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (store)
)
