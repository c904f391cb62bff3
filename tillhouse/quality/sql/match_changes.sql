-- Each incoming sale line against the stored fact.
WITH compared AS (
    SELECT DISTINCT row_no, batch_id, sent.sale_id, held.sale_id IS NOT NULL AS known,
        concat_ws(',',
            if(sent.sale_date IS DISTINCT FROM held.sale_date, 'sale_date', NULL),
            if(sent.store_id IS DISTINCT FROM held.store_id, 'store_id', NULL),
            if(sent.product_id IS DISTINCT FROM held.product_id, 'product_id', NULL),
            if(sent.units_sold IS DISTINCT FROM held.units_sold, 'units_sold', NULL),
            if(sent.receipt IS DISTINCT FROM held.receipt, 'receipt', NULL)) AS differing
    FROM receipt_line_batches sent LEFT JOIN receipt_lines held ON held.sale_id = sent.sale_id
)
SELECT row_no, batch_id, sale_id,
       CASE WHEN sale_id IS NULL THEN 'no_key' WHEN NOT known THEN 'new'
            WHEN differing <> '' THEN 'changed' ELSE 'unchanged' END AS outcome,
       if(outcome = 'changed', differing, NULL) AS changed_columns
FROM compared
