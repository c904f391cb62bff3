-- Flagged lines per accepted batch and issue, and those whose sale's newest version is sound.
WITH copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM receipt_lines
    UNION ALL
    SELECT * EXCLUDE (row_no, copied_at) FROM receipt_line_batches
    WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE entity = 'sales')
), rejected AS (
    SELECT batch_id FROM copies GROUP BY batch_id
    HAVING count(*) > count(DISTINCT sale_id) OR bool_or(length(receipt) > 200)
), versions AS (
    SELECT batch_id, sale_id, CASE
        WHEN coalesce(store_id, -1) < 0 THEN 'Invalid idStore'
        WHEN coalesce(product_id, -1) < 0 THEN 'Invalid idProduct'
        WHEN coalesce(trim(receipt, ' '), '') = '' THEN 'Invalid receipt'
        WHEN coalesce(units_sold, -1) < 0 THEN 'Possible return or invalid unitsSold'
    END AS issue
    FROM copies ANTI JOIN rejected USING (batch_id)
), newest AS (
    SELECT sale_id, arg_max(issue IS NULL, batch_id) AS sound FROM versions GROUP BY sale_id
)
SELECT batch_id, issue, count(*) AS flagged, count(*) FILTER (sound) AS mended,
       flagged - mended AS still_open
FROM versions JOIN newest USING (sale_id)
WHERE issue IS NOT NULL
GROUP BY batch_id, issue
