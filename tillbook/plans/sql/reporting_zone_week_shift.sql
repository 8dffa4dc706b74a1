-- with: downloads, facts, store_clocks
SELECT
    store, either AS week, currency,
    count(*) FILTER (paris = either) AS paris_documents,
    count(*) FILTER (own = either) AS local_documents,
    count(*) FILTER (own <> either) AS moved_out,
    count(*) FILTER (paris <> either) AS moved_in,
    sum(if(paris = either, current_total, 0))::DOUBLE AS paris_sales,
    sum(if(own = either, current_total, 0))::DOUBLE AS local_sales
FROM (
    SELECT *, unnest(list_distinct([paris, own])) AS either
    FROM (SELECT store, currency, current_total, week AS paris, date_trunc('week', store_ts)::DATE AS own FROM clocked)
)
GROUP BY ALL
