-- Products connected by frequent pairs with a lift of 2 or more.
WITH RECURSIVE members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, sale_date, receipt) AS basket, product_id
    FROM receipt_lines JOIN products USING (product_id)
    WHERE units_sold > 0 AND store_id IS NOT NULL AND sale_date IS NOT NULL
      AND trim(receipt, ' ') <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
           a.baskets AS baskets_a, b.baskets AS baskets_b,
           (SELECT count(DISTINCT basket) FROM members) AS all_baskets
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 10
), links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM pairs WHERE pair_baskets * all_baskets >= 2 * baskets_a * baskets_b
), reach AS (
    SELECT product_id, product_id AS reached FROM products
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
