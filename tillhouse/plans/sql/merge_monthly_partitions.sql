-- What each batch does to each month that it touches.
WITH versions AS (
    SELECT sale_id, coalesce(batch_id, 0) AS since, units_sold,
           coalesce(strftime(sale_date, '%Y-%m'), 'none') AS new_month
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id, batch_id ORDER BY row_no DESC) = 1
), spans AS (
    SELECT *, lag(new_month) OVER history AS old_month, lead(since) OVER history AS until
    FROM versions
    WINDOW history AS (PARTITION BY sale_id ORDER BY since)
), touched AS (
    SELECT DISTINCT since AS batch_id, unnest([old_month, new_month]) AS sale_month
    FROM spans WHERE since > 0
), seen AS (
    SELECT *, since = batch_id AS in_batch, new_month = sale_month AS here,
           since <= batch_id AND coalesce(until > batch_id, true) AS in_force
    FROM touched JOIN spans ON sale_month IN (old_month, new_month)
)
SELECT batch_id, sale_month,
       count(*) FILTER (in_batch AND old_month IS NULL) AS inserted,
       count(*) FILTER (in_batch AND old_month = new_month) AS replaced,
       count(*) FILTER (in_batch AND old_month <> new_month AND here) AS moved_in,
       count(*) FILTER (in_batch AND NOT here) AS moved_out,
       count(*) FILTER (in_force AND here) AS rows_after,
       coalesce(sum(units_sold) FILTER (in_force AND here), 0)::BIGINT AS units_after
FROM seen
GROUP BY ALL
