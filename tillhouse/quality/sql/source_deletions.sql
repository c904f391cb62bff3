-- Keys that the newest whole copy lacks.
WITH held (entity, row_key, batch_id) AS (
    SELECT 'products', product_id::VARCHAR, coalesce(batch_id, 0)
    FROM (FROM products UNION ALL BY NAME FROM product_batches)
    UNION ALL
    SELECT 'stores', store_id::VARCHAR, coalesce(batch_id, 0)
    FROM (FROM stores UNION ALL BY NAME FROM store_batches)
    UNION ALL
    SELECT 'inventory', inventory_id::VARCHAR, coalesce(batch_id, 0)
    FROM (FROM inventory UNION ALL BY NAME FROM inventory_batches)
)
SELECT entity, row_key, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM (SELECT *, max(batch_id) OVER (PARTITION BY entity) AS newest FROM held)
WHERE row_key IS NOT NULL
GROUP BY entity, row_key
HAVING last_batch < max(newest)
