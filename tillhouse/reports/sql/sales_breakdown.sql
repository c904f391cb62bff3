-- Units, turnover and cost of goods per period and category.
WITH calendar_periods AS (
    SELECT cal_date AS sale_date, unnest(['year', 'month', 'week', 'day']) AS grain,
           unnest([trim(cal_year, ' '), yyyy_mm, yyyy_ww, cal_date::VARCHAR]) AS period
    FROM calendar_days
)
SELECT grain, period, coalesce(lower(rtrim(category, ' ')), 'n/a') AS category,
       coalesce(sum(units_sold), 0)::BIGINT AS units,
       sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS turnover,
       sum(coalesce(units_sold, 0) * coalesce(unit_cost, 0)::DECIMAL(38, 2)) AS goods_cost
FROM receipt_lines s JOIN products p ON p.product_id = coalesce(s.product_id, 0)
JOIN calendar_periods USING (sale_date)
GROUP BY ALL
