-- Every batch that is registered or has rows.
WITH copies AS (
    SELECT 'calendar' AS entity, batch_id, copied_at FROM calendar_batches
    UNION ALL SELECT 'products', batch_id, copied_at FROM product_batches
    UNION ALL SELECT 'stores', batch_id, copied_at FROM store_batches
    UNION ALL SELECT 'sales', batch_id, copied_at FROM receipt_line_batches
    UNION ALL SELECT 'inventory', batch_id, copied_at FROM inventory_batches
)
SELECT entity, batch_id, started_at, count(copied_at) AS copied_rows,
       min(copied_at) AS first_copied_at, max(copied_at) AS last_copied_at,
       CASE WHEN started_at IS NULL THEN 'unregistered' WHEN copied_rows = 0 THEN 'empty'
            ELSE 'copied' END AS state
FROM load_batches FULL JOIN copies USING (entity, batch_id)
GROUP BY entity, batch_id, started_at
