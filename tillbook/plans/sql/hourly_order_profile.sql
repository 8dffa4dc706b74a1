-- with: downloads, facts, store_clocks
SELECT k.store, iso_weekday::INT AS iso_weekday, local_hour::INT AS local_hour,
    count(doc) AS documents, count(*) FILTER (is_net_order) AS net_orders,
    coalesce(sum(gross_items), 0)::BIGINT AS gross_items, count(doc) / k.total AS document_share
FROM (
    SELECT *, unnest(range(24)) AS local_hour
    FROM (SELECT store, count(*) AS total, unnest(range(1, 8)) AS iso_weekday FROM clocked GROUP BY store)
) k
LEFT JOIN clocked c ON c.store = k.store AND isodow(store_ts) = iso_weekday AND hour(store_ts) = local_hour
GROUP BY k.store, k.total, iso_weekday, local_hour
