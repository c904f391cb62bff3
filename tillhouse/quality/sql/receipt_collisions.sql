-- Receipts used in several stores or on several days.
SELECT coalesce(receipt, '0') AS receipt, count(*) AS lines,
       count(DISTINCT coalesce(store_id, 0)) AS store_count,
       count(DISTINCT sale_date) AS date_count,
       count(DISTINCT (coalesce(store_id, 0), sale_date)) AS visits,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM receipt_lines
GROUP BY 1
HAVING store_count > 1 OR date_count > 1
