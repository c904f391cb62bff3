-- The counts at which a stock row crosses zero.
WITH counts AS (
    SELECT DISTINCT * FROM (FROM inventory UNION ALL BY NAME FROM inventory_batches)
    WHERE inventory_id IS NOT NULL AND in_stock IS NOT NULL
)
SELECT row_no, inventory_id, batch_id, store_id, product_id,
       if(in_stock > 0, 'back', 'out') AS alert, lag(in_stock::INT) OVER history AS previous_stock,
       in_stock::INT AS in_stock
FROM counts
WINDOW history AS (PARTITION BY inventory_id ORDER BY batch_id NULLS FIRST, row_no)
QUALIFY (previous_stock > 0) <> (in_stock > 0)
