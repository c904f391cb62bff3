-- The outcome of every batch of every entity. The wording of errors is left out.
WITH copies AS (
    SELECT 'calendar' AS entity, coalesce(batch_id, 0) AS batch_id, datekey AS id,
        length(month_name) > 10 OR length(yyyy_mm) > 7 OR length(yyyy_ww) > 7
            OR list_bool_or([NOT regexp_full_match(label, ' *[+-]?[0-9]+ *')
                             OR try_cast(label AS DOUBLE) NOT BETWEEN -32768 AND 32767
                             FOR label IN [cal_year, month_no, week_no]]) AS faulty,
        false AS bad
    FROM (FROM calendar_days UNION ALL BY NAME FROM calendar_batches)
    UNION ALL
    SELECT 'products' AS entity, coalesce(batch_id, 0) AS batch_id, product_id AS id,
        length(product_name) > 50 OR length(category) > 50 AS faulty,
        false AS bad
    FROM (FROM products UNION ALL BY NAME FROM product_batches)
    UNION ALL
    SELECT 'stores' AS entity, coalesce(batch_id, 0) AS batch_id, store_id AS id,
        coalesce(
            length(store_name) > 50 OR length(city) > 50
            OR length(store_location) > 50, true) AS faulty,
        false AS bad
    FROM (FROM stores UNION ALL BY NAME FROM store_batches)
    UNION ALL
    SELECT 'sales' AS entity, coalesce(batch_id, 0) AS batch_id, sale_id AS id,
        length(receipt) > 200 AS faulty,
        coalesce(store_id < 0 OR product_id < 0 OR units_sold < 0
                 OR trim(receipt, ' ') = '', true) AS bad
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    UNION ALL
    SELECT 'inventory' AS entity, coalesce(batch_id, 0) AS batch_id, inventory_id AS id,
        false AS faulty,
        false AS bad
    FROM (FROM inventory UNION ALL BY NAME FROM inventory_batches)
), batches AS (
    SELECT entity, unnest([0] || coalesce(list(batch_id) FILTER (batch_id > 0), [])) AS batch_id
    FROM (VALUES ('calendar'), ('products'), ('stores'), ('sales'), ('inventory')) known (entity)
    LEFT JOIN load_batches USING (entity)
    GROUP BY entity
), judged AS (
    SELECT entity, batch_id, count(bad) AS source_rows,
           count(bad) > count(DISTINCT id) OR coalesce(bool_or(faulty), false) AS failed
    FROM batches LEFT JOIN copies USING (entity, batch_id)
    GROUP BY ALL
), accepted AS (
    SELECT entity, batch_id, bad, batch_id = min(batch_id) OVER (PARTITION BY entity, id) AS is_new
    FROM copies JOIN judged USING (entity, batch_id)
    WHERE NOT failed
)
SELECT entity, batch_id, CASE WHEN failed THEN 'failed' ELSE 'succeeded' END AS status, source_rows,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated,
       count(*) FILTER (bad) AS flagged
FROM judged LEFT JOIN accepted USING (entity, batch_id)
GROUP BY ALL
