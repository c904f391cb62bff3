-- Days that the calendar lacks or repeats.
WITH span AS (
    SELECT unnest(generate_series(min(cal_date), max(cal_date), INTERVAL 1 DAY))::DATE AS the_day
    FROM calendar_days
), all_days AS (
    SELECT the_day, the_day IN (FROM span) AS inside,
           (SELECT count(*) FROM calendar_days WHERE cal_date = the_day) AS calendar_rows
    FROM (FROM span UNION SELECT sale_date FROM receipt_lines WHERE sale_date IS NOT NULL)
)
SELECT the_day AS problem_date,
       CASE WHEN NOT inside THEN 'outside' WHEN calendar_rows = 0 THEN 'missing'
            ELSE 'repeated' END AS problem,
       calendar_rows, count(sale_id) AS lines, coalesce(sum(units_sold), 0)::BIGINT AS units
FROM all_days LEFT JOIN receipt_lines ON sale_date = the_day
WHERE calendar_rows <> 1
GROUP BY ALL
