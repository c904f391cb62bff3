-- The sales fact after all lenient loads. row_id is left out, because its order within a batch is
-- free.
WITH batches AS (
    SELECT 0::BIGINT AS batch_id, TIMESTAMP '2023-01-01' AS started_at
    UNION ALL SELECT batch_id, started_at FROM load_batches WHERE entity = 'sales'
), copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM receipt_lines
    UNION ALL SELECT * EXCLUDE (row_no, copied_at) FROM receipt_line_batches
), rejected AS (
    SELECT batch_id FROM copies GROUP BY batch_id
    HAVING count(*) > count(DISTINCT sale_id)
        OR bool_or(length(receipt) > 200)
), accepted AS (
    SELECT * FROM copies JOIN batches USING (batch_id) ANTI JOIN rejected USING (batch_id)
), published AS (
    SELECT *, first_value(batch_id) OVER history AS first_batch,
           first_value(started_at) OVER history AS first_at
    FROM accepted
    WINDOW history AS (PARTITION BY sale_id ORDER BY batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY sale_id)
)
SELECT sale_id::VARCHAR AS row_key, sale_date, coalesce(store_id, 0) AS store_id,
       coalesce(product_id, 0) AS product_id, coalesce(units_sold, 0)::SMALLINT AS units_sold,
       coalesce(receipt, '0') AS receipt,
       first_batch AS row_batch, first_at AS row_created, first_at AS row_modified
FROM published
