-- Listed stores and products with sale lines but no stock row.
SELECT store_id, product_id, count(*) AS lines, coalesce(sum(units_sold), 0)::BIGINT AS units,
       max(sale_date) AS last_sale_date
FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
ANTI JOIN inventory USING (store_id, product_id)
GROUP BY ALL
