-- Names that several stores, or several products, share.
WITH named AS (
    SELECT 'stores' AS entity, store_id AS id, store_name AS spelling FROM stores
    UNION ALL SELECT 'products', product_id, product_name FROM products
)
SELECT entity, lower(rtrim(spelling, ' ')) AS name, count(*) AS bearers,
       count(DISTINCT spelling) AS spellings, min(id) AS least_id, max(id) AS greatest_id
FROM named
WHERE spelling IS NOT NULL
GROUP BY ALL
HAVING bearers > 1
