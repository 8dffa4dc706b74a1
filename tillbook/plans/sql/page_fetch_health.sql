-- with: pages
SELECT
    store,
    count(DISTINCT pull_id) AS pulls,
    (SELECT count(*) FROM incomplete i WHERE i.store = r.store) AS incomplete_pulls,
    count(*) AS responses,
    count(*) FILTER (http_status = 200) AS ok_pages,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IN (500, 502, 503, 504)) AS server_errors,
    responses - ok_pages - rate_limited - server_errors AS other_responses,
    (SELECT count(*) FROM checked_pages p WHERE p.store = r.store AND copy_number = 1 AND NOT is_sound)
        AS corrupt_pages,
    (SELECT count(*) FROM docs d WHERE d.store = r.store AND copy_number = 1) AS documents,
    max(attempt) AS max_attempt
FROM (SELECT DISTINCT store, response_id, pull_id, http_status, attempt FROM order_pages) r
GROUP BY store
