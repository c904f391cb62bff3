-- The latest sale that each negative line could be returning.
SELECT back.sale_id AS return_sale_id, -(back.units_sold::INT) AS returned_units,
       sold.sale_id AS matched_sale_id, (back.sale_date - sold.sale_date)::INT AS days_between
FROM receipt_lines back
LEFT JOIN receipt_lines sold
  ON sold.store_id = back.store_id AND sold.product_id = back.product_id
 AND sold.units_sold >= -(back.units_sold::INT)
 AND sold.sale_date BETWEEN back.sale_date - 30 AND back.sale_date
WHERE back.units_sold < 0
QUALIFY row_number() OVER (
    PARTITION BY back.sale_id ORDER BY sold.sale_date DESC, sold.sale_id DESC) = 1
