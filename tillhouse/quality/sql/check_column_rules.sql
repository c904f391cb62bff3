-- Values that break a column's rule.
WITH rules (entity, column_name, required, max_length, is_number) AS (VALUES
    ('calendar', 'datekey', true, NULL, false),
    ('calendar', 'cal_year', false, NULL, true),
    ('calendar', 'month_no', false, NULL, true),
    ('calendar', 'week_no', false, NULL, true),
    ('calendar', 'month_name', false, 10, false),
    ('calendar', 'yyyy_mm', false, 7, false),
    ('calendar', 'yyyy_ww', false, 7, false),
    ('products', 'product_id', true, NULL, false),
    ('products', 'product_name', false, 50, false),
    ('products', 'category', false, 50, false),
    ('stores', 'store_id', true, NULL, false),
    ('stores', 'store_name', true, 50, false),
    ('stores', 'city', true, 50, false),
    ('stores', 'store_location', true, 50, false),
    ('sales', 'sale_id', true, NULL, false),
    ('sales', 'receipt', false, 200, false),
    ('inventory', 'inventory_id', true, NULL, false)
), copies (entity, row_no, batch_id, fields) AS (
    SELECT 'calendar', row_no, batch_id, to_json(t) FROM calendar_batches t
    UNION SELECT 'products', row_no, batch_id, to_json(t) FROM product_batches t
    UNION SELECT 'stores', row_no, batch_id, to_json(t) FROM store_batches t
    UNION SELECT 'sales', row_no, batch_id, to_json(t) FROM receipt_line_batches t
    UNION SELECT 'inventory', row_no, batch_id, to_json(t) FROM inventory_batches t
), cells AS (
    SELECT *, fields ->> column_name AS bad_value FROM copies JOIN rules USING (entity)
)
SELECT entity, row_no, column_name, batch_id,
    CASE
        WHEN required AND bad_value IS NULL THEN 'missing'
        WHEN length(bad_value) > max_length THEN 'too_long'
        WHEN is_number AND (NOT regexp_full_match(bad_value, ' *[+-]?[0-9]+ *')
            OR try_cast(bad_value AS DOUBLE) NOT BETWEEN -32768 AND 32767) THEN 'not_smallint'
    END AS problem,
    bad_value
FROM cells
WHERE problem IS NOT NULL
