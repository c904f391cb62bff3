-- Pairs of products that share ten baskets or more.
WITH members AS (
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
)
SELECT * EXCLUDE (all_baskets), pair_baskets / all_baskets AS support,
       pair_baskets / baskets_a AS confidence_ab, pair_baskets / baskets_b AS confidence_ba,
       pair_baskets * all_baskets / (baskets_a * baskets_b) AS lift
FROM pairs
