-- Turnover per receipt over the published sales and products.
WITH sales_copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM receipt_lines
    UNION ALL
    SELECT * EXCLUDE (row_no, copied_at) FROM receipt_line_batches
    WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE entity = 'sales')
), sales_published AS (
    SELECT * FROM sales_copies
    WHERE batch_id NOT IN (
        SELECT batch_id FROM sales_copies GROUP BY batch_id
        HAVING count(*) > count(DISTINCT sale_id)
            OR bool_or(length(receipt) > 200))
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY sale_id)
), products_copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM products
    UNION ALL
    SELECT * EXCLUDE (row_no, copied_at) FROM product_batches
    WHERE batch_id IN (SELECT batch_id FROM load_batches WHERE entity = 'products')
), products_published AS (
    SELECT * FROM products_copies
    WHERE batch_id NOT IN (
        SELECT batch_id FROM products_copies GROUP BY batch_id
        HAVING count(*) > count(DISTINCT product_id)
            OR bool_or(length(product_name) > 50 OR length(category) > 50))
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY product_id)
)
SELECT count(*) AS lines, count(DISTINCT coalesce(receipt, '0')) AS receipts,
       sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS turnover,
       turnover::DOUBLE / receipts AS average_turnover
FROM sales_published s JOIN products_published p ON p.product_id = coalesce(s.product_id, 0)
