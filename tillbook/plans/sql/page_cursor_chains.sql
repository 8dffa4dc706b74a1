WITH RECURSIVE
standing AS MATERIALIZED (
    SELECT store, pull_id, page_token, next_token, response_id
    FROM order_pages
    WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY store, pull_id, page_token ORDER BY response_id DESC) = 1
),
walk AS (
    SELECT *, [response_id] AS visited FROM standing WHERE page_token IS NULL
    UNION ALL
    SELECT s.*, list_append(visited, s.response_id)
    FROM walk w JOIN standing s ON s.store = w.store AND s.pull_id = w.pull_id AND s.page_token = w.next_token
    WHERE NOT list_contains(visited, s.response_id)
)
SELECT s.store, s.pull_id, s.page_token, response_id, len(visited) AS page_number,
    bool_or(visited IS NOT NULL AND s.next_token IS NULL) OVER (PARTITION BY s.store, s.pull_id) AS chain_complete
FROM standing s LEFT JOIN walk USING (response_id)
