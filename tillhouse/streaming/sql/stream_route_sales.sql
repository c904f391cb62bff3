-- Each distinct row of the feed with its route and first issue.
WITH judged AS (
    SELECT DISTINCT row_no, batch_id, sale_id, CASE
        WHEN sale_id IS NULL THEN 'Missing key'
        WHEN coalesce(store_id, -1) < 0 THEN 'Invalid idStore'
        WHEN coalesce(product_id, -1) < 0 THEN 'Invalid idProduct'
        WHEN coalesce(trim(receipt, ' '), '') = '' THEN 'Invalid receipt'
        WHEN coalesce(units_sold, -1) < 0 THEN 'Possible return or invalid unitsSold'
        WHEN length(receipt) > 200 THEN 'Receipt too long'
    END AS issue
    FROM receipt_line_batches
)
SELECT row_no, batch_id, sale_id, if(issue IS NULL, 'staging', 'quarantine') AS route, issue
FROM judged
