-- What each of four scheduled runs takes, and how many keys are published after it.
WITH copies AS (
    SELECT 'calendar' AS entity, coalesce(batch_id, 0) AS batch_id, row_no, datekey AS id,
        length(month_name) > 10 OR length(yyyy_mm) > 7 OR length(yyyy_ww) > 7 AS faulty,
        list_bool_or([NOT regexp_full_match(label, ' *[+-]?[0-9]+ *')
                      OR try_cast(label AS DOUBLE) NOT BETWEEN -32768 AND 32767
                      FOR label IN [cal_year, month_no, week_no]]) AS unconvertible
    FROM (FROM calendar_days UNION ALL BY NAME FROM calendar_batches)
    UNION ALL
    SELECT 'products', coalesce(batch_id, 0), row_no, product_id,
        length(product_name) > 50 OR length(category) > 50, false
    FROM (FROM products UNION ALL BY NAME FROM product_batches)
    UNION ALL
    SELECT 'stores', coalesce(batch_id, 0), row_no, store_id,
        (length(store_name) > 50 OR length(city) > 50 OR length(store_location) > 50) IS NOT false,
        false
    FROM (FROM stores UNION ALL BY NAME FROM store_batches)
    UNION ALL
    SELECT 'sales', coalesce(batch_id, 0), row_no, sale_id, length(receipt) > 200, false
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    UNION ALL
    SELECT 'inventory', coalesce(batch_id, 0), row_no, inventory_id, false, false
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
), taken AS (
    SELECT *, CASE WHEN batch_id = 0 OR started_at < '2023-01-20' THEN 1
                   WHEN started_at < '2023-03-01' THEN 2 ELSE 3 END AS run_no
    FROM judged
), arrivals AS (
    SELECT entity AS of_entity, id, min(run_no) AS first_run
    FROM copies JOIN taken USING (entity, batch_id) WHERE NOT failed GROUP BY ALL
)
SELECT run_no, entity, count(batch_id) AS batches_taken, count(*) FILTER (failed) AS batches_failed,
       (SELECT count(*) FROM arrivals WHERE of_entity = entity AND first_run <= run_no)
           AS published_rows,
       sum(batches_failed) OVER (PARTITION BY run_no) > 0 AS run_failed
FROM (FROM (VALUES (1), (2), (3), (4)) runs (run_no), entities)
LEFT JOIN taken USING (run_no, entity)
GROUP BY run_no, entity
