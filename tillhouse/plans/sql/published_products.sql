-- The products after all loads. row_id is left out, because its order within a batch is free.
WITH batches AS (
    SELECT 0::BIGINT AS batch_id, TIMESTAMP '2023-01-01' AS started_at
    UNION ALL SELECT batch_id, started_at FROM load_batches WHERE entity = 'products'
), copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM products
    UNION ALL SELECT * EXCLUDE (row_no, copied_at) FROM product_batches
), rejected AS (
    SELECT batch_id FROM copies GROUP BY batch_id
    HAVING count(*) > count(DISTINCT product_id)
        OR bool_or(length(product_name) > 50 OR length(category) > 50)
), accepted AS (
    SELECT * FROM copies JOIN batches USING (batch_id) ANTI JOIN rejected USING (batch_id)
), published AS (
    SELECT *, first_value(batch_id) OVER history AS first_batch,
           first_value(started_at) OVER history AS first_at
    FROM accepted
    WINDOW history AS (PARTITION BY product_id ORDER BY batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY product_id)
)
SELECT product_id::VARCHAR AS row_key, product_name, coalesce(category, 'n/a') AS category,
       coalesce(unit_cost, 0)::DECIMAL(19, 2) AS unit_cost,
       coalesce(unit_price, 0)::DECIMAL(19, 2) AS unit_price,
       first_batch AS row_batch, first_at AS row_created, started_at AS row_modified
FROM published
