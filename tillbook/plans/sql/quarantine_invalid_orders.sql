-- with: downloads, facts
SELECT
    store, order_id, fetched_at, created_at,
    CASE
        WHEN created_at IS NULL OR created_at = '' THEN 'missing_created_at'
        WHEN created_ts IS NULL THEN 'bad_created_at'
        WHEN bad_line_quantities > 0 THEN 'bad_line_quantity'
        ELSE 'bad_refund_quantity'
    END AS reason,
    bad_line_quantities, bad_refund_quantities
FROM facts
WHERE NOT is_valid
