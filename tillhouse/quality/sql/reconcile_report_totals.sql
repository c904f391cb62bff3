-- From each store's units in the fact to its units in joined reports.
WITH lines AS (
    SELECT coalesce(store_id, 0) AS store_id, coalesce(units_sold, 0) AS units,
           (SELECT count(*) FROM calendar_days WHERE cal_date = sale_date) AS times,
           coalesce(product_id, 0) IN (SELECT product_id FROM products) AS listed
    FROM receipt_lines
)
SELECT store_id, sum(units)::BIGINT AS fact_units,
       sum(if(times = 0, units, 0))::BIGINT AS off_calendar_units,
       sum(if(times > 0 AND NOT listed, units, 0))::BIGINT AS unknown_product_units,
       sum(if(times > 0 AND listed, units * (times - 1), 0))::BIGINT AS doubled_units,
       sum(if(listed, units * times, 0))::BIGINT AS reported_units
FROM lines
GROUP BY store_id
