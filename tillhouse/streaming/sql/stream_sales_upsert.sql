-- The newest version of every sale, with defaults.
WITH sales AS (
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY batch_id DESC NULLS LAST, row_no DESC) = 1
)
SELECT sale_id, sale_date, coalesce(store_id, 0) AS store_id, coalesce(product_id, 0) AS product_id,
       coalesce(units_sold, 0)::SMALLINT AS units_sold, coalesce(receipt, '0') AS receipt,
       coalesce(batch_id, 0) AS last_batch
FROM sales
