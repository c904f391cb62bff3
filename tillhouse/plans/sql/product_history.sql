-- The versions of each product.
WITH states AS (
    SELECT product_id, coalesce(batch_id, 0) AS from_batch, product_name,
           coalesce(category, 'n/a') AS category,
           coalesce(unit_cost, 0)::DECIMAL(19, 2) AS unit_cost,
           coalesce(unit_price, 0)::DECIMAL(19, 2) AS unit_price
    FROM (FROM products UNION ALL BY NAME FROM product_batches)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, batch_id ORDER BY row_no DESC) = 1
), versions AS (
    FROM states
    QUALIFY (product_name, category, unit_cost, unit_price) IS DISTINCT FROM
        lag((product_name, category, unit_cost, unit_price))
            OVER (PARTITION BY product_id ORDER BY from_batch)
)
SELECT product_id, (row_number() OVER history)::INT AS version_no, product_name, category,
       unit_cost, unit_price, from_batch, lead(from_batch) OVER history AS to_batch,
       to_batch IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY product_id ORDER BY from_batch)
