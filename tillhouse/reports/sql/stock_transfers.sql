-- Transfers as the overlaps of surpluses and needs, each laid end to end.
WITH stock AS (
    SELECT store_id, product_id, lower(rtrim(city, ' ')) AS town,
           greatest(sum(in_stock), 0) AS held
    FROM inventory JOIN stores USING (store_id)
    GROUP BY ALL
), demand AS (
    SELECT store_id, product_id, sum(units_sold) AS units
    FROM receipt_lines WHERE sale_date BETWEEN '2022-12-04' AND '2022-12-31'
    GROUP BY ALL
), parties AS (
    SELECT *, held - greatest(units, 0) AS balance, abs(balance) AS size,
           sum(size) OVER (PARTITION BY town, product_id, sign(balance)
                           ORDER BY size DESC, store_id) AS reach
    FROM stock LEFT JOIN demand USING (store_id, product_id)
), moves AS (
    SELECT product_id, giver.store_id AS from_store_id, taker.store_id AS to_store_id,
           (least(giver.reach, taker.reach)
            - greatest(giver.reach - giver.size, taker.reach - taker.size))::BIGINT AS units
    FROM parties giver JOIN parties taker USING (town, product_id)
    WHERE giver.balance > 0 AND taker.balance < 0
)
FROM moves WHERE units > 0
