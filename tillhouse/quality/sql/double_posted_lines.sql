-- Lines equal to one with a lesser id.
SELECT sale_id, first_value(sale_id) OVER alike AS original_sale_id,
       row_number() OVER alike AS copy_no
FROM receipt_lines
WHERE trim(receipt, ' ') <> ''
WINDOW alike AS (PARTITION BY sale_date, store_id, product_id, units_sold, receipt ORDER BY sale_id)
QUALIFY copy_no > 1
