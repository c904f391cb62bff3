-- Mean basket value and units, per store and for the chain.
WITH lines AS (
    SELECT coalesce(store_id, 0) AS store_id, coalesce(receipt, '0') AS receipt,
           coalesce(units_sold, 0) AS units,
           coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2) AS turnover
    FROM receipt_lines s JOIN products p ON p.product_id = coalesce(s.product_id, 0)
)
SELECT if(store_id IS NULL, 'chain', 'store') AS scope, store_id,
       count(DISTINCT receipt) AS baskets, sum(turnover)::DOUBLE / baskets AS average_value,
       sum(units)::DOUBLE / baskets AS average_units
FROM lines
GROUP BY ROLLUP (store_id)
