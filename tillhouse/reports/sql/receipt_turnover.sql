-- Lines, units and turnover per receipt.
SELECT coalesce(receipt, '0') AS receipt, count(*) AS lines,
       coalesce(sum(units_sold), 0)::BIGINT AS units,
       sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS turnover
FROM receipt_lines s JOIN products p ON p.product_id = coalesce(s.product_id, 0)
GROUP BY ALL
