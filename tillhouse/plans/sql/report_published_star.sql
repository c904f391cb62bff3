-- Units, turnover and cost by store attribute and period, from the tables after all loads.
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
), entities (entity) AS (
    VALUES ('calendar'), ('products'), ('stores'), ('sales')
), judged AS (
    SELECT entity, batch_id, started_at,
           count(copies.entity) > count(DISTINCT id)
               OR bool_or(faulty OR unconvertible) IS true AS failed
    FROM (FROM load_batches UNION ALL BY NAME SELECT entity, 0::BIGINT AS batch_id FROM entities)
    LEFT JOIN copies USING (entity, batch_id)
    GROUP BY ALL
), published AS (
    SELECT entity, id, max(batch_id) AS last_batch
    FROM copies JOIN judged USING (entity, batch_id) WHERE NOT failed GROUP BY ALL
), calendar_now AS (
    FROM (FROM calendar_days UNION ALL BY NAME FROM calendar_batches) versions
    SEMI JOIN published ON (entity, id, last_batch) = ('calendar', datekey, coalesce(batch_id, 0))
), products_now AS (
    FROM (FROM products UNION ALL BY NAME FROM product_batches) versions
    SEMI JOIN published ON (entity, id, last_batch) = ('products', product_id, coalesce(batch_id, 0))
), stores_now AS (
    FROM (FROM stores UNION ALL BY NAME FROM store_batches) versions
    SEMI JOIN published ON (entity, id, last_batch) = ('stores', store_id, coalesce(batch_id, 0))
), sales_now AS (
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches) versions
    SEMI JOIN published ON (entity, id, last_batch) = ('sales', sale_id, coalesce(batch_id, 0))
), lines AS (
    SELECT coalesce(units_sold, 0) AS units, coalesce(unit_price, 0)::DECIMAL(30, 2) AS price,
           coalesce(unit_cost, 0)::DECIMAL(30, 2) AS cost, store_name, city, store_location,
           try_cast(cal_year AS SMALLINT)::TEXT AS year, yyyy_mm AS month, yyyy_ww AS week,
           cal_date::TEXT AS day
    FROM sales_now s
    JOIN stores_now t ON t.store_id = coalesce(s.store_id, 0)
    JOIN products_now p ON p.product_id = coalesce(s.product_id, 0)
    JOIN calendar_now ON cal_date = sale_date
)
SELECT grain, period, attribute, lower(rtrim(name, ' ')) AS label, sum(units)::BIGINT AS units,
       sum(units * price)::DECIMAL(38, 2) AS turnover,
       sum(units * cost)::DECIMAL(38, 2) AS goods_cost
FROM lines
UNPIVOT INCLUDE NULLS (period FOR grain IN (year, month, week, day))
UNPIVOT (name FOR attribute IN (store_name, city, store_location))
GROUP BY ALL
