-- Faulty lines per store and month under both policies.
WITH lines AS (
    SELECT *, coalesce(store_id < 0, true) AS no_store,
           coalesce(product_id < 0, true) AS no_product, coalesce(units_sold < 0, true) AS no_units,
           coalesce(trim(receipt, ' ') = '', true) AS no_receipt,
           no_store OR no_product OR no_units OR no_receipt AS flagged,
           no_receipt OR coalesce(store_id = 0 OR product_id = 0 OR units_sold = 0, true) AS failed
    FROM receipt_lines
)
SELECT coalesce(store_id, 0) AS store_id, strftime(sale_date, '%Y-%m') AS sale_month,
       count(*) AS lines, count(*) FILTER (no_store) AS bad_store,
       count(*) FILTER (no_product) AS bad_product, count(*) FILTER (no_units) AS bad_units,
       count(*) FILTER (no_receipt) AS bad_receipt, count(*) FILTER (flagged) AS lenient_flagged,
       count(*) FILTER (failed) AS strict_failed,
       count(*) FILTER (flagged AND failed) AS both_policies,
       lenient_flagged / count(*) AS flagged_share
FROM lines
GROUP BY 1, 2
