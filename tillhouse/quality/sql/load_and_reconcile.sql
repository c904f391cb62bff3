-- How the newest source version of each key compares with the last one that a load accepted.
WITH copies AS (
    SELECT 'calendar' AS entity, coalesce(batch_id, 0) AS batch_id, row_no, datekey AS id,
        length(month_name) > 10 OR length(yyyy_mm) > 7 OR length(yyyy_ww) > 7 AS faulty,
        list_bool_or([NOT regexp_full_match(label, ' *[+-]?[0-9]+ *')
                      OR try_cast(label AS DOUBLE) NOT BETWEEN -32768 AND 32767
                      FOR label IN [cal_year, month_no, week_no]]) AS unconvertible,
        [cal_date::TEXT, month_name, yyyy_mm, yyyy_ww]
            || [try_cast(n AS SMALLINT)::TEXT FOR n IN [cal_year, month_no, week_no]] AS content
    FROM (FROM calendar_days UNION ALL BY NAME FROM calendar_batches)
    UNION ALL
    SELECT 'products', coalesce(batch_id, 0), row_no, product_id,
        length(product_name) > 50 OR length(category) > 50, false,
        [product_name, coalesce(category, 'n/a'),
         coalesce(unit_cost, 0)::TEXT, coalesce(unit_price, 0)::TEXT]
    FROM (FROM products UNION ALL BY NAME FROM product_batches)
    UNION ALL
    SELECT 'stores', coalesce(batch_id, 0), row_no, store_id,
        (length(store_name) > 50 OR length(city) > 50 OR length(store_location) > 50) IS NOT false,
        false, [store_name, city, store_location]
    FROM (FROM stores UNION ALL BY NAME FROM store_batches)
    UNION ALL
    SELECT 'sales', coalesce(batch_id, 0), row_no, sale_id, length(receipt) > 200, false,
        [sale_date::TEXT, coalesce(store_id, 0)::TEXT, coalesce(product_id, 0)::TEXT,
         coalesce(units_sold, 0)::TEXT, coalesce(receipt, '0')]
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    UNION ALL
    SELECT 'inventory', coalesce(batch_id, 0), row_no, inventory_id, false, false,
        [store_id::TEXT, product_id::TEXT, in_stock::TEXT]
    FROM (FROM inventory UNION ALL BY NAME FROM inventory_batches)
), entities (entity) AS (
    VALUES ('calendar'), ('products'), ('stores'), ('sales'), ('inventory')
), judged AS (
    SELECT entity, batch_id, started_at,
           count(copies.entity) > count(DISTINCT id)
               OR bool_or(faulty OR unconvertible) IS true AS failed
    FROM (FROM load_batches UNION ALL BY NAME SELECT entity, 0::BIGINT AS batch_id FROM entities)
    LEFT JOIN copies USING (entity, batch_id)
    GROUP BY ALL
), published AS (
    SELECT entity, id, arg_max(content, batch_id) AS stored
    FROM copies JOIN judged USING (entity, batch_id) WHERE NOT failed GROUP BY ALL
), newest AS (
    FROM copies WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY batch_id DESC, row_no DESC) = 1
)
SELECT entity, batch_id, count(*) AS source_keys, count(*) - count(stored) AS missing_keys,
       count(stored) FILTER (content IS DISTINCT FROM stored OR unconvertible) AS stale_keys,
       source_keys - missing_keys - stale_keys AS current_keys
FROM newest LEFT JOIN published USING (entity, id)
GROUP BY entity, batch_id
