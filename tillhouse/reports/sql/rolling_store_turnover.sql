-- Daily turnover per store without gaps, with running totals.
WITH daily AS (
    SELECT store_id, sale_date,
           sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS taken
    FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE sale_date BETWEEN (SELECT min(cal_date) FROM calendar_days)
                        AND (SELECT max(cal_date) FROM calendar_days)
    GROUP BY ALL
), every_day AS (
    SELECT store_id,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily GROUP BY store_id
)
SELECT store_id, sale_date, coalesce(taken, 0) AS turnover,
       sum(turnover) OVER (of_store ROWS 6 PRECEDING) AS turnover_7d,
       sum(turnover) OVER (of_store ROWS 27 PRECEDING) AS turnover_28d,
       sum(turnover) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date)
           AS turnover_ytd
FROM every_day LEFT JOIN daily USING (store_id, sale_date)
WINDOW of_store AS (PARTITION BY store_id ORDER BY sale_date)
