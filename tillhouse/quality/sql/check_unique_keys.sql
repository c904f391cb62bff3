-- Keys with more than one row in a batch.
WITH counted (entity, batch_id, row_key, row_count, versions) AS (
    SELECT 'calendar', batch_id, datekey::VARCHAR, count(*),
           count(DISTINCT (cal_date, cal_year, month_no, month_name, yyyy_mm, week_no, yyyy_ww))
    FROM calendar_batches GROUP BY ALL
    UNION ALL
    SELECT 'products', batch_id, product_id::VARCHAR, count(*),
           count(DISTINCT (product_name, category, unit_cost, unit_price))
    FROM product_batches GROUP BY ALL
    UNION ALL
    SELECT 'stores', batch_id, store_id::VARCHAR, count(*),
           count(DISTINCT (store_name, city, store_location))
    FROM store_batches GROUP BY ALL
    UNION ALL
    SELECT 'sales', batch_id, sale_id::VARCHAR, count(*),
           count(DISTINCT (sale_date, store_id, product_id, units_sold, receipt))
    FROM receipt_line_batches GROUP BY ALL
    UNION ALL
    SELECT 'inventory', batch_id, inventory_id::VARCHAR, count(*),
           count(DISTINCT (store_id, product_id, in_stock))
    FROM inventory_batches GROUP BY ALL
)
FROM counted WHERE row_key IS NOT NULL AND row_count > 1
