-- Mean turnover per receipt.
SELECT sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2))::DOUBLE
       / count(DISTINCT coalesce(receipt, '0')) AS average_turnover
FROM receipt_lines s JOIN products p ON p.product_id = coalesce(s.product_id, 0)
