-- The versions of each store.
WITH states AS (
    SELECT store_id, coalesce(batch_id, 0) AS from_batch, store_name, city, store_location
    FROM (FROM stores UNION ALL BY NAME FROM store_batches)
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, batch_id ORDER BY row_no DESC) = 1
), versions AS (
    FROM states
    QUALIFY (store_name, city, store_location) IS DISTINCT FROM
        lag((store_name, city, store_location)) OVER (PARTITION BY store_id ORDER BY from_batch)
)
SELECT store_id, (row_number() OVER history)::INT AS version_no, store_name, city, store_location,
       from_batch, lead(from_batch) OVER history AS to_batch, to_batch IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY store_id ORDER BY from_batch)
