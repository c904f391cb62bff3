-- Each sale's store and product members.
WITH store_members AS (
    SELECT *, row_number() OVER (ORDER BY placeholder, store_id) AS member
    FROM (
        SELECT store_id, false AS placeholder FROM stores
        UNION
        SELECT store_id, true FROM receipt_lines ANTI JOIN stores USING (store_id)
        WHERE store_id > 0
    )
), product_members AS (
    SELECT *, row_number() OVER (ORDER BY placeholder, product_id) AS member
    FROM (
        SELECT product_id, false AS placeholder FROM products
        UNION
        SELECT product_id, true FROM receipt_lines ANTI JOIN products USING (product_id)
        WHERE product_id > 0
    )
)
SELECT sale_id, coalesce(s.member, 0) AS store_key, coalesce(p.member, 0) AS product_key,
       coalesce(s.placeholder, false) AS store_placeholder,
       coalesce(p.placeholder, false) AS product_placeholder
FROM receipt_lines
LEFT JOIN store_members s USING (store_id)
LEFT JOIN product_members p USING (product_id)
