-- Turnover at the prices of the day and at current prices.
WITH sales AS (
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY batch_id DESC NULLS LAST, row_no DESC) = 1
), prices AS (
    SELECT product_id, coalesce(copied_at, '-infinity') AS since, coalesce(row_no, 0) AS row_no,
           coalesce(unit_price, 0)::DECIMAL(38, 2) AS price
    FROM (FROM products UNION ALL BY NAME FROM product_batches)
), priced AS (
    SELECT sale_id, product_id, sale_date, coalesce(units_sold, 0) AS units_sold,
           last(price ORDER BY since, p.row_no) FILTER (since::DATE <= sale_date) AS price_then,
           last(price ORDER BY since, p.row_no) AS price_now
    FROM sales JOIN prices p USING (product_id)
    GROUP BY ALL
)
SELECT product_id, strftime(sale_date, '%Y-%m') AS sale_month, sum(units_sold)::BIGINT AS units,
       sum(units_sold * price_then) AS turnover_then, sum(units_sold * price_now) AS turnover_now,
       turnover_now - turnover_then AS restated_by
FROM priced
WHERE price_then IS NOT NULL
GROUP BY 1, 2
