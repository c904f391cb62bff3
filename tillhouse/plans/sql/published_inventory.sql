-- The stock fact after all loads. row_id is left out, because its order within a batch is free.
WITH batches AS (
    SELECT 0::BIGINT AS batch_id, TIMESTAMP '2023-01-01' AS started_at
    UNION ALL SELECT batch_id, started_at FROM load_batches WHERE entity = 'inventory'
), copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM inventory
    UNION ALL SELECT * EXCLUDE (row_no, copied_at) FROM inventory_batches
), rejected AS (
    SELECT batch_id FROM copies GROUP BY batch_id
    HAVING count(*) > count(DISTINCT inventory_id)
), accepted AS (
    SELECT * FROM copies JOIN batches USING (batch_id) ANTI JOIN rejected USING (batch_id)
), published AS (
    SELECT *, first_value(batch_id) OVER history AS first_batch,
           first_value(started_at) OVER history AS first_at
    FROM accepted
    WINDOW history AS (PARTITION BY inventory_id ORDER BY batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY inventory_id)
)
SELECT inventory_id::VARCHAR AS row_key, store_id, product_id, in_stock::INT AS in_stock,
       first_batch AS row_batch, first_at AS row_created, started_at AS row_modified
FROM published
