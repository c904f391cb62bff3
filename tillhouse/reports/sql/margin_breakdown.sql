-- Gross margin by city, kind of site and category, with every subtotal.
WITH lines AS (
    SELECT coalesce(lower(rtrim(city, ' ')), 'n/a') AS city,
           coalesce(lower(rtrim(store_location, ' ')), 'n/a') AS store_location,
           coalesce(lower(rtrim(category, ' ')), 'n/a') AS category,
           coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2) AS taken,
           coalesce(units_sold, 0) * coalesce(unit_cost, 0)::DECIMAL(38, 2) AS paid
    FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
)
SELECT grouping(city, store_location, category)::INT AS totalled, city, store_location, category,
       sum(taken) AS turnover, sum(paid) AS goods_cost, turnover - goods_cost AS margin,
       margin::DOUBLE / nullif(turnover, 0)::DOUBLE AS margin_rate
FROM lines
GROUP BY CUBE (city, store_location, category)
HAVING count(*) > 0
