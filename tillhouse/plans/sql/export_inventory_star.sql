-- Stock rows with their store and product attributes.
SELECT inventory_id, store_id, store_name, city, store_location, product_id, product_name,
       coalesce(category, 'n/a') AS category, in_stock::INT AS in_stock,
       coalesce(in_stock, 0) * coalesce(unit_cost, 0)::DECIMAL(38, 2) AS value_at_cost,
       coalesce(in_stock, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2) AS value_at_price
FROM inventory JOIN stores USING (store_id) JOIN products USING (product_id)
