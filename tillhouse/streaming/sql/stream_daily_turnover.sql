-- Totals per store and day over the newest version of every sale in the feed.
WITH sales AS (
    FROM receipt_line_batches WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY batch_id DESC, row_no DESC) = 1
)
SELECT coalesce(store_id, 0) AS store_id, sale_date, count(*) AS lines,
       coalesce(sum(units_sold), 0)::BIGINT AS units,
       sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS turnover
FROM sales s JOIN products p ON p.product_id = coalesce(s.product_id, 0)
WHERE sale_date IS NOT NULL
GROUP BY ALL
