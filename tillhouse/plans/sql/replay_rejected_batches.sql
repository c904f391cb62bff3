-- What becomes of each row of a rejected sales batch.
WITH listed AS (
    SELECT * FROM receipt_line_batches JOIN load_batches USING (batch_id) WHERE entity = 'sales'
), rejected AS (
    SELECT batch_id FROM listed GROUP BY batch_id
    HAVING count(*) > count(DISTINCT sale_id) OR bool_or(length(receipt) > 200)
)
SELECT DISTINCT row_no, batch_id, sale_id,
    CASE
        WHEN sale_id IS NULL THEN 'no_key'
        WHEN length(receipt) > 200 THEN 'too_long'
        WHEN EXISTS (
            FROM listed later
            WHERE later.sale_id = own.sale_id AND coalesce(length(later.receipt), 0) <= 200
              AND (later.batch_id, later.row_no) > (own.batch_id, own.row_no)) THEN 'superseded'
        WHEN sale_id IN (
            SELECT sale_id FROM receipt_lines
            UNION ALL SELECT sale_id FROM listed ANTI JOIN rejected USING (batch_id)) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM listed own SEMI JOIN rejected USING (batch_id)
