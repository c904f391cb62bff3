-- Exact percentiles of each store's basket values.
WITH totals AS (
    SELECT store_id,
           sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS turnover
    FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
    GROUP BY store_id, coalesce(receipt, '0')
), sorted AS (
    SELECT store_id, count(*) AS baskets, list(turnover ORDER BY turnover) AS rising
    FROM totals GROUP BY store_id
)
SELECT store_id, baskets,
       rising[(25 * baskets + 99) // 100] AS p25, rising[(50 * baskets + 99) // 100] AS p50,
       rising[(75 * baskets + 99) // 100] AS p75, rising[(99 * baskets + 99) // 100] AS p99,
       rising[baskets] AS max_value
FROM sorted
