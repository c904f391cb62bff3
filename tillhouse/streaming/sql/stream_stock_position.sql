-- The latest count of each store and product, less the sales since.
WITH sales AS (
    FROM receipt_line_batches WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC, row_no DESC) = 1
), counts AS (
    FROM inventory_batches WHERE inventory_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY batch_id DESC, row_no DESC) = 1
), counted AS (
    SELECT store_id, product_id, max(copied_at)::DATE AS count_date,
           coalesce(sum(in_stock), 0)::BIGINT AS counted_stock
    FROM counts
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, product_id, count_date, counted_stock,
       coalesce(sum(units_sold) FILTER (sale_date >= count_date), 0)::BIGINT AS sold_since,
       counted_stock - sold_since AS on_hand
FROM counted LEFT JOIN sales USING (store_id, product_id)
GROUP BY store_id, product_id, count_date, counted_stock
