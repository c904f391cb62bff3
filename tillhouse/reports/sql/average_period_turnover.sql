-- Each store's mean turnover over the periods in which it has a line.
WITH calendar_periods AS (
    SELECT cal_date AS sale_date, unnest(['year', 'month', 'week', 'day']) AS grain,
           unnest([trim(cal_year, ' '), yyyy_mm, yyyy_ww, cal_date::VARCHAR]) AS period
    FROM calendar_days
)
SELECT grain, coalesce(store_id, 0) AS store_id, count(DISTINCT [period]) AS periods,
       sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2))::DOUBLE
           / periods AS average_turnover
FROM receipt_lines s JOIN products p ON p.product_id = coalesce(s.product_id, 0)
JOIN calendar_periods USING (sale_date)
GROUP BY 1, 2
