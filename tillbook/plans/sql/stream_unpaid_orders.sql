-- with: feed, facts
WITH at_deadline AS (
    SELECT *
    FROM (SELECT *, min(updated_at) OVER (PARTITION BY store, order_id) + INTERVAL 72 HOUR AS deadline FROM facts)
    WHERE updated_at <= deadline
    QUALIFY row_number() OVER (PARTITION BY store, order_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT store, order_id, deadline, financial_status, currency, gross_total::DOUBLE AS gross_total
FROM at_deadline
WHERE deadline <= (SELECT max(updated_at) FROM docs) AND topic <> 'deleted' AND NOT is_cancelled
    AND financial_status IN ('pending', 'authorized', 'partially_paid')
