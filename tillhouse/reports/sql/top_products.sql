-- Each store's five best products per month.
WITH monthly AS (
    SELECT store_id, strftime(sale_date, '%Y-%m') AS sale_month, product_id, product_name,
           coalesce(sum(units_sold), 0)::BIGINT AS units,
           sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS turnover
    FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sale_month, (row_number() OVER best_first)::INT AS place, product_id,
       product_name, units, turnover
FROM monthly
WINDOW best_first AS (PARTITION BY store_id, sale_month ORDER BY turnover DESC, product_id)
QUALIFY place <= 5
