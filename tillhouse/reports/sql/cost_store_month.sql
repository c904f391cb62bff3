-- Unit cost summed over the lines of store 2 in May 2021.
SELECT sum(coalesce(unit_cost, 0))::DECIMAL(38, 2) AS unit_cost_total
FROM receipt_lines s JOIN products p ON p.product_id = coalesce(s.product_id, 0)
JOIN calendar_days ON cal_date = sale_date
WHERE store_id = 2 AND trim(cal_year, ' ') = '2021' AND lower(rtrim(month_name, ' ')) = 'may'
