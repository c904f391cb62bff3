-- The calendar after all loads.
WITH batches AS (
    SELECT 0::BIGINT AS batch_id, TIMESTAMP '2023-01-01' AS started_at
    UNION ALL SELECT batch_id, started_at FROM load_batches WHERE entity = 'calendar'
), copies AS (
    SELECT 0::BIGINT AS batch_id, * FROM calendar_days
    UNION ALL SELECT * EXCLUDE (row_no, copied_at) FROM calendar_batches
), rejected AS (
    SELECT batch_id FROM copies GROUP BY batch_id
    HAVING count(*) > count(DISTINCT datekey)
        OR bool_or(length(month_name) > 10 OR length(yyyy_mm) > 7 OR length(yyyy_ww) > 7
            OR list_bool_or([NOT regexp_full_match(label, ' *[+-]?[0-9]+ *')
                             OR try_cast(label AS DOUBLE) NOT BETWEEN -32768 AND 32767
                             FOR label IN [cal_year, month_no, week_no]]))
), accepted AS (
    SELECT * FROM copies JOIN batches USING (batch_id) ANTI JOIN rejected USING (batch_id)
), published AS (
    SELECT *, first_value(batch_id) OVER history AS first_batch,
           first_value(started_at) OVER history AS first_at
    FROM accepted
    WINDOW history AS (PARTITION BY datekey ORDER BY batch_id)
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY datekey)
)
SELECT datekey, cal_date, try_cast(cal_year AS SMALLINT) AS cal_year,
       try_cast(month_no AS SMALLINT) AS month_no, month_name, yyyy_mm,
       try_cast(week_no AS SMALLINT) AS week_no, yyyy_ww,
       batch_id AS row_batch, first_at AS row_created, started_at AS row_modified
FROM published
