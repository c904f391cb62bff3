-- Sales with their calendar and product attributes.
SELECT sale_id, datekey, sale_date, yyyy_mm, yyyy_ww, coalesce(store_id, 0) AS store_id,
       p.product_id, product_name, coalesce(category, 'n/a') AS category,
       coalesce(receipt, '0') AS receipt, coalesce(units_sold, 0)::SMALLINT AS units_sold,
       coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2) AS turnover,
       coalesce(units_sold, 0) * coalesce(unit_cost, 0)::DECIMAL(38, 2) AS goods_cost
FROM receipt_lines s
JOIN products p ON p.product_id = coalesce(s.product_id, 0)
JOIN calendar_days ON cal_date = sale_date
