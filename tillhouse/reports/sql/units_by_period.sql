-- Units per period, store and product.
WITH calendar_periods AS (
    SELECT cal_date AS sale_date, unnest(['year', 'month', 'week', 'day']) AS grain,
           unnest([trim(cal_year, ' '), yyyy_mm, yyyy_ww, cal_date::VARCHAR]) AS period
    FROM calendar_days
)
SELECT grain, period, coalesce(store_id, 0) AS store_id, coalesce(product_id, 0) AS product_id,
       coalesce(sum(units_sold), 0)::BIGINT AS units
FROM receipt_lines JOIN calendar_periods USING (sale_date)
GROUP BY ALL
