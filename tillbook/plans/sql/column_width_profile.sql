-- with: downloads, facts, reports
WITH cells AS (
    SELECT store, 'weekly_summary' AS report, to_json(r) AS cells FROM summary_report r
    UNION ALL SELECT store, 'reconciliation', to_json(r) FROM reconciled_report r
    UNION ALL SELECT store, 'order_audit', to_json(r) FROM order_report r
    UNION ALL SELECT store, 'sku_weekly_detail', to_json(r)
    FROM (SELECT * FROM (SELECT DISTINCT store FROM reported) LEFT JOIN detail_report USING (store)) r
    UNION ALL SELECT store, 'line_audit', to_json(r)
    FROM (SELECT * FROM (SELECT DISTINCT store FROM reported) LEFT JOIN line_report USING (store)) r
),
texts AS (
    SELECT store, report, cell.key AS column_name, CASE
        WHEN json_type(cell.value) = 'DOUBLE'
            THEN regexp_replace(printf('%.6f', try_cast(cell.value AS DOUBLE)), '(\.\d+?)0*$', '\1')
        ELSE cell.value ->> '$'
    END AS text
    FROM (SELECT store, report, unnest(map_entries(cells::MAP(TEXT, JSON))) AS cell FROM cells)
    WHERE cell.key <> 'store'
)
SELECT store, report, column_name, greatest(max(length(text)), length(column_name))::INT AS max_length,
    least(max_length + 2, 45) AS width
FROM texts
GROUP BY store, report, column_name
