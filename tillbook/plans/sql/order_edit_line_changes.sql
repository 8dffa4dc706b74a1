-- with: feed, facts
WITH edits AS (
    SELECT store, order_id, update_id, updated_at,
        lag(doc) OVER (PARTITION BY store, order_id ORDER BY updated_at, update_id) AS earlier
    FROM facts
    WHERE is_valid AND topic <> 'deleted'
    QUALIFY earlier IS NOT NULL
),
units AS (
    SELECT doc, line_item_id, sum(gross_quantity)::BIGINT AS units
    FROM ordered WHERE line_item_id IS NOT NULL GROUP BY ALL
),
older AS (SELECT update_id, line_item_id, units AS old_quantity FROM edits JOIN units ON doc = earlier),
newer AS (SELECT update_id, line_item_id, units AS new_quantity FROM edits JOIN units ON doc = update_id)
SELECT
    store, order_id, update_id, updated_at, line_item_id,
    CASE
        WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'removed' ELSE 'quantity_changed'
    END AS change_kind,
    old_quantity, new_quantity
FROM older FULL JOIN newer USING (update_id, line_item_id) JOIN edits USING (update_id)
WHERE old_quantity IS DISTINCT FROM new_quantity
