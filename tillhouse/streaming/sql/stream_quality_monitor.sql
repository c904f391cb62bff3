-- Lines and flagged lines in ten-minute windows that start every five.
WITH placed AS (
    SELECT batch_id,
           time_bucket(INTERVAL 5 MINUTE, copied_at) - to_minutes(unnest([0, 5])) AS window_start,
           coalesce(store_id < 0 OR product_id < 0 OR units_sold < 0
                    OR trim(receipt, ' ') = '', true) AS bad
    FROM (SELECT DISTINCT * FROM receipt_line_batches)
)
SELECT batch_id, window_start, count(*) AS lines, count(*) FILTER (bad) AS flagged,
       flagged * 10 > lines AS alert
FROM placed
GROUP BY batch_id, window_start
