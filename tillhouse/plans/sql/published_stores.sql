-- The stores after all loads. row_id is left out, because its order within a batch is free.
WITH batches AS (
    SELECT 0::BIGINT AS batch_id, TIMESTAMP '2023-01-01' AS started_at
    UNION ALL SELECT batch_id, started_at FROM load_batches WHERE entity = 'stores'
), copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM stores
    UNION ALL SELECT * EXCLUDE (row_no, copied_at) FROM store_batches
), rejected AS (
    SELECT batch_id FROM copies GROUP BY batch_id
    HAVING count(*) > count(DISTINCT store_id)
        OR bool_or(coalesce(
            length(store_name) > 50 OR length(city) > 50 OR length(store_location) > 50, true))
), accepted AS (
    SELECT * FROM copies JOIN batches USING (batch_id) ANTI JOIN rejected USING (batch_id)
), published AS (
    SELECT *, first_value(batch_id) OVER history AS first_batch,
           first_value(started_at) OVER history AS first_at
    FROM accepted
    WINDOW history AS (PARTITION BY store_id ORDER BY batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY store_id)
)
SELECT store_id::VARCHAR AS row_key, store_name, city, store_location,
       first_batch AS row_batch, first_at AS row_created, started_at AS row_modified
FROM published
