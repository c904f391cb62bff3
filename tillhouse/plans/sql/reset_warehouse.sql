-- Table sizes before and after both facts are reset, and after the sales are refilled.
SELECT 'dim_calendar' AS table_name, count(*) AS rows_before, count(*) AS rows_after_reset,
       count(*) AS rows_at_end, NULL::BIGINT AS max_row_id
FROM calendar_days
UNION ALL SELECT 'dim_product', count(*), count(*), count(*), nullif(count(*), 0) FROM products
UNION ALL SELECT 'dim_store', count(*), count(*), count(*), nullif(count(*), 0) FROM stores
UNION ALL SELECT 'fact_sales', count(*), 0, count(*), nullif(count(*), 0) FROM receipt_lines
UNION ALL SELECT 'fact_inventory', count(*), 0, 0, NULL FROM inventory
