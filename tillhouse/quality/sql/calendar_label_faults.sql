-- Calendar labels that do not say what their date does.
WITH cells AS (
    SELECT datekey, cal_date,
           unnest(['cal_year', 'month_no', 'week_no', 'month_name', 'yyyy_mm', 'yyyy_ww'])
               AS column_name,
           unnest([cal_year, month_no, week_no, month_name, yyyy_mm, yyyy_ww]) AS label,
           unnest([year(cal_date)::VARCHAR, month(cal_date)::VARCHAR, week(cal_date)::VARCHAR,
                   lower(monthname(cal_date)), strftime(cal_date, '%Y-%m'),
                   strftime(cal_date, '%G-%V')]) AS expected
    FROM calendar_days WHERE cal_date IS NOT NULL
)
FROM cells
WHERE expected IS DISTINCT FROM CASE
    WHEN column_name IN ('yyyy_mm', 'yyyy_ww') THEN label
    WHEN column_name = 'month_name' THEN lower(rtrim(label, ' '))
    WHEN regexp_full_match(label, ' *[+-]?[0-9]+ *') THEN try_cast(label AS SMALLINT)::VARCHAR
END
