-- Fact values that no dimension row has.
WITH orphans (fact, dimension, missing_value, quantity) AS (
    SELECT 'sales', 'store', store_id::VARCHAR, units_sold
    FROM receipt_lines ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'sales', 'product', product_id::VARCHAR, units_sold
    FROM receipt_lines ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'sales', 'calendar', sale_date::VARCHAR, units_sold
    FROM receipt_lines ANTI JOIN calendar_days ON cal_date = sale_date
    UNION ALL
    SELECT 'inventory', 'store', store_id::VARCHAR, in_stock
    FROM inventory ANTI JOIN stores USING (store_id)
    UNION ALL
    SELECT 'inventory', 'product', product_id::VARCHAR, in_stock
    FROM inventory ANTI JOIN products USING (product_id)
)
SELECT fact, dimension, missing_value, count(*) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM orphans
GROUP BY ALL
