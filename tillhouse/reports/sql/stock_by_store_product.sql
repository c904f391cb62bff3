-- Stock per store and product, per store and per product.
WITH stock AS (FROM inventory JOIN stores USING (store_id) JOIN products USING (product_id))
SELECT 'store_product' AS breakdown, store_id, product_id, store_name, product_name,
       sum(in_stock)::BIGINT AS in_stock
FROM stock GROUP BY ALL
UNION ALL
SELECT 'store', store_id, NULL, store_name, NULL, sum(in_stock)::BIGINT FROM stock GROUP BY ALL
UNION ALL
SELECT 'product', NULL, product_id, NULL, product_name, sum(in_stock)::BIGINT
FROM stock GROUP BY ALL
