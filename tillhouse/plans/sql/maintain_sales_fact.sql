-- Each store's lines and units after the load, the replay, the live feed and the back-out.
WITH copies AS (
    SELECT * REPLACE (coalesce(batch_id, 0) AS batch_id)
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
), batches AS (
    SELECT batch_id, batch_id = 0 OR entity IS NOT DISTINCT FROM 'sales' AS listed,
           (entity = 'sales' AND strftime(started_at, '%Y-%m') = '2023-02') IS true AS withdrawn,
           count(*) > count(DISTINCT sale_id) OR bool_or(length(receipt) > 200) IS true AS rejected
    FROM copies LEFT JOIN load_batches USING (batch_id)
    GROUP BY ALL
), stages AS (
    SELECT batch_id, unnest(['loaded', 'replayed', 'streamed', 'withdrawn']) AS stage,
           unnest([listed AND NOT rejected, listed, true, NOT withdrawn]) AS admitted
    FROM batches
), facts AS (
    FROM copies JOIN stages USING (batch_id)
    WHERE admitted AND sale_id IS NOT NULL AND coalesce(length(receipt), 0) <= 200
    QUALIFY row_number() OVER (PARTITION BY stage, sale_id ORDER BY batch_id DESC, row_no DESC) = 1
)
SELECT stage, coalesce(store_id, 0) AS store_id, count(*) AS lines,
       sum(coalesce(units_sold, 0))::BIGINT AS units
FROM facts
GROUP BY ALL
