-- Sets of two or more products that twenty baskets hold.
WITH RECURSIVE members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, sale_date, receipt) AS basket, product_id
    FROM receipt_lines JOIN products USING (product_id)
    WHERE units_sold > 0 AND store_id IS NOT NULL AND sale_date IS NOT NULL
      AND trim(receipt, ' ') <> ''
), held AS (
    SELECT basket, [product_id] AS items FROM members
    UNION ALL
    SELECT basket, list_append(items, product_id)
    FROM held JOIN members USING (basket)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 20
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size, count(*) AS baskets
FROM held
WHERE len(items) > 1
GROUP BY items
