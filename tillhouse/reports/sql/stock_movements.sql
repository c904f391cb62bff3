-- Successive counts of each store and product, and the sales between them.
WITH batches AS (
    SELECT 0::BIGINT AS batch_id, DATE '2023-01-01' AS counted_on
    UNION ALL SELECT batch_id, started_at::DATE FROM load_batches WHERE entity = 'inventory'
), counted AS (
    SELECT * REPLACE (coalesce(batch_id, 0) AS batch_id)
    FROM (FROM inventory UNION ALL BY NAME FROM inventory_batches)
    WHERE inventory_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, inventory_id ORDER BY row_no DESC) = 1
), counts AS (
    SELECT store_id, product_id, batch_id, counted_on, sum(in_stock)::BIGINT AS closing_stock
    FROM counted JOIN batches USING (batch_id)
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND in_stock IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(batch_id) OVER history AS previous_batch,
           lag(closing_stock) OVER history AS opening_stock, lag(counted_on) OVER history AS since
    FROM counts
    WINDOW history AS (PARTITION BY store_id, product_id ORDER BY batch_id)
), sales AS (
    FROM receipt_line_batches WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC, row_no DESC) = 1
)
SELECT store_id, product_id, steps.batch_id, previous_batch, opening_stock, closing_stock,
       coalesce(sold, 0)::BIGINT AS units_sold,
       (closing_stock - opening_stock + coalesce(sold, 0))::BIGINT AS other_change
FROM steps LEFT JOIN (
    SELECT store_id, product_id, steps.batch_id, sum(units_sold) AS sold
    FROM steps JOIN sales USING (store_id, product_id)
    WHERE sale_date >= since AND sale_date < counted_on
    GROUP BY ALL
) USING (store_id, product_id, batch_id)
WHERE previous_batch IS NOT NULL
