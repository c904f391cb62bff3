-- Units that store 3 sold in April 2021.
SELECT sum(coalesce(units_sold, 0))::BIGINT AS units
FROM receipt_lines JOIN calendar_days ON cal_date = sale_date
WHERE store_id = 3 AND trim(cal_year, ' ') = '2021' AND lower(rtrim(month_name, ' ')) = 'april'
