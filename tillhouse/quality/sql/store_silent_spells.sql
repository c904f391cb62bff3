-- Gaps of seven days or more between a store's selling days.
WITH active AS (
    SELECT DISTINCT store_id, sale_date
    FROM receipt_lines JOIN stores USING (store_id)
    WHERE sale_date BETWEEN (SELECT min(cal_date) FROM calendar_days)
                        AND (SELECT max(cal_date) FROM calendar_days)
)
SELECT store_id, sale_date + 1 AS first_day,
       lead(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS last_day,
       (last_day - sale_date)::INT AS silent_days
FROM active
QUALIFY silent_days >= 7
