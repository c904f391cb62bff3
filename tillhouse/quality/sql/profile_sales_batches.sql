-- A profile of each sales column in each batch.
WITH copies AS (
    SELECT * REPLACE (coalesce(batch_id, 0) AS batch_id)
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
), profiles (
    batch_id, column_name, row_count, null_count, distinct_count, min_value, max_value, max_length
) AS (
    SELECT batch_id, 'sale_id', count(*), count(*) - count(sale_id),
           count(DISTINCT sale_id), min(sale_id)::VARCHAR, max(sale_id)::VARCHAR,
           max(length(sale_id::VARCHAR))::INT
    FROM copies GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'sale_date', count(*), count(*) - count(sale_date),
           count(DISTINCT sale_date), min(sale_date)::VARCHAR, max(sale_date)::VARCHAR,
           max(length(sale_date::VARCHAR))::INT
    FROM copies GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'store_id', count(*), count(*) - count(store_id),
           count(DISTINCT store_id), min(store_id)::VARCHAR, max(store_id)::VARCHAR,
           max(length(store_id::VARCHAR))::INT
    FROM copies GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'product_id', count(*), count(*) - count(product_id),
           count(DISTINCT product_id), min(product_id)::VARCHAR, max(product_id)::VARCHAR,
           max(length(product_id::VARCHAR))::INT
    FROM copies GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'units_sold', count(*), count(*) - count(units_sold),
           count(DISTINCT units_sold), min(units_sold)::VARCHAR, max(units_sold)::VARCHAR,
           max(length(units_sold::VARCHAR))::INT
    FROM copies GROUP BY batch_id
    UNION ALL
    SELECT batch_id, 'receipt', count(*), count(*) - count(receipt),
           count(DISTINCT receipt), min(receipt)::VARCHAR, max(receipt)::VARCHAR,
           max(length(receipt::VARCHAR))::INT
    FROM copies GROUP BY batch_id
)
FROM profiles
