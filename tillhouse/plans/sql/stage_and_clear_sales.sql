-- The valid registered sales batches, less the oldest that has rows.
WITH listed AS (
    SELECT * FROM receipt_line_batches JOIN load_batches USING (batch_id) WHERE entity = 'sales'
), rejected AS (
    SELECT batch_id FROM listed GROUP BY batch_id
    HAVING count(*) > count(DISTINCT sale_id) OR bool_or(length(receipt) > 200)
)
SELECT batch_id AS row_batch, sale_id::VARCHAR AS row_key, sale_date, store_id, product_id,
       units_sold, receipt, started_at AS row_created
FROM listed ANTI JOIN rejected USING (batch_id)
QUALIFY batch_id > min(batch_id) OVER ()
