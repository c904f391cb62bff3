-- Stock value and days of cover at the rate of the last 90 days of 2022.
WITH stock AS (
    SELECT store_id, product_id, unit_cost, coalesce(sum(in_stock), 0)::BIGINT AS in_stock
    FROM inventory JOIN stores USING (store_id) JOIN products USING (product_id)
    GROUP BY ALL
), demand AS (
    SELECT store_id, product_id, sum(units_sold) AS units
    FROM receipt_lines WHERE sale_date BETWEEN '2022-10-03' AND '2022-12-31'
    GROUP BY ALL
)
SELECT store_id, product_id, in_stock,
       in_stock * coalesce(unit_cost, 0)::DECIMAL(38, 2) AS stock_value,
       coalesce(units, 0)::BIGINT AS recent_units,
       CASE WHEN units > 0 THEN 90 * greatest(in_stock, 0) / units::DOUBLE END AS days_of_cover,
       CASE WHEN units > 0 THEN if(in_stock > 0, 'selling', 'sold_out')
            ELSE if(in_stock > 0, 'dead', 'idle') END AS status
FROM stock LEFT JOIN demand USING (store_id, product_id)
