-- The stock rows of one product name in one store name.
SELECT inventory_id, store_id, product_id, in_stock::INT AS in_stock
FROM inventory JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE lower(rtrim(store_name, ' ')) = 'wimblequill toys ostermarl 2'
  AND lower(rtrim(product_name, ' ')) = 'clockwork otter'
