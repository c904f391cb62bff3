-- The strict checks of every batch that can be staged, up to the first failure.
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
), sizes AS (
    SELECT batch_id, started_at, count(sale_id) AS lines,
           bool_or(coalesce(store_id = 0 OR product_id = 0 OR units_sold = 0
                            OR trim(receipt, ' ') = '', true)) AS has_empty
    FROM batches ANTI JOIN rejected USING (batch_id) LEFT JOIN copies USING (batch_id)
    GROUP BY ALL
), checks AS (
    SELECT *, 1 AS step, 'Records Existence' AS check_type, CASE WHEN lines = 0
        THEN 'No records found for the provided BatchId in the staging table.' END AS error_message
    FROM sizes
    UNION ALL
    SELECT *, 2, 'Field Emptiness Check', CASE WHEN has_empty
        THEN 'One or more records have empty receipt, unitsSold, idStore, or idProduct fields.' END
    FROM sizes WHERE lines > 0
)
SELECT batch_id, check_type, if(error_message IS NULL, 'Pass', 'Fail') AS check_result,
       error_message, started_at AS logged_at, row_number() OVER (ORDER BY batch_id, step) AS log_id
FROM checks
