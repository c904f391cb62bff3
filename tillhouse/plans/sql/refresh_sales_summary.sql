-- The monthly summary, built afresh from the newest version of every sale.
WITH sales AS (
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY batch_id DESC NULLS LAST, row_no DESC) = 1
)
SELECT coalesce(store_id, 0) AS store_id, coalesce(product_id, 0) AS product_id,
       strftime(sale_date, '%Y-%m') AS sale_month, count(*) AS lines,
       coalesce(sum(units_sold), 0)::BIGINT AS units
FROM sales
WHERE sale_date IS NOT NULL
GROUP BY ALL
