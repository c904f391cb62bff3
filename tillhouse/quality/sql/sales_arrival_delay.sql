-- Days from a new sale's date to its first arrival, per store.
WITH arrivals AS (
    SELECT store_id, (copied_at::DATE - sale_date)::INT AS delay
    FROM receipt_line_batches ANTI JOIN receipt_lines USING (sale_id)
    WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY copied_at, row_no) = 1
)
SELECT coalesce(store_id, 0) AS store_id, count(*) AS new_sales,
       median(delay::DOUBLE) AS median_delay, max(delay) AS max_delay,
       count(*) FILTER (delay > 30) AS late_sales, count(*) FILTER (delay < 0) AS future_sales
FROM arrivals
WHERE delay IS NOT NULL
GROUP BY ALL
