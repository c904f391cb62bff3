-- The sales whose last version came in a load of February 2023.
WITH versions AS (
    SELECT * REPLACE (coalesce(batch_id, 0) AS batch_id), coalesce(batch_id, 0) IN (
        SELECT batch_id FROM load_batches
        WHERE entity = 'sales' AND strftime(started_at, '%Y-%m') = '2023-02') AS withdrawn
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    WHERE sale_id IS NOT NULL
), newest AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC, row_no DESC) = 1
), kept AS (
    FROM versions WHERE NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC, row_no DESC) = 1
)
SELECT sale_id, newest.batch_id AS withdrawn_batch,
       if(kept.batch_id IS NULL, 'deleted', 'restored') AS outcome, kept.batch_id AS restored_batch,
       kept.sale_date, kept.store_id, kept.product_id, kept.units_sold, kept.receipt
FROM newest LEFT JOIN kept USING (sale_id)
WHERE newest.withdrawn
