-- The issue log. log_id is left out, because its order within a batch is free.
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
)
SELECT batch_id, sale_id::VARCHAR AS row_key,
    CASE
        WHEN coalesce(store_id, -1) < 0 THEN 'Invalid idStore'
        WHEN coalesce(product_id, -1) < 0 THEN 'Invalid idProduct'
        WHEN coalesce(trim(receipt, ' '), '') = '' THEN 'Invalid receipt'
        WHEN coalesce(units_sold, -1) < 0 THEN 'Possible return or invalid unitsSold'
    END AS issue,
    started_at AS logged_at
FROM accepted
WHERE issue IS NOT NULL
