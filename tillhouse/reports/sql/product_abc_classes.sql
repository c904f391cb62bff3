-- Products classed by cumulative share of turnover.
WITH earned AS (
    SELECT product_id,
           sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS turnover
    FROM products LEFT JOIN receipt_lines USING (product_id)
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, greatest(turnover, 0) AS gain,
           sum(gain) OVER best_first AS so_far, sum(gain) OVER () AS whole
    FROM earned
    WINDOW best_first AS (ORDER BY turnover DESC, product_id)
)
SELECT product_id, turnover, place, so_far::DOUBLE / nullif(whole, 0)::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - gain) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - gain) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
