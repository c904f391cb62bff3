-- Monthly turnover against the same month a year before.
WITH monthly AS (
    SELECT store_id, date_trunc('month', sale_date) AS first_day,
           sum(coalesce(units_sold, 0) * coalesce(unit_price, 0)::DECIMAL(38, 2)) AS taken
    FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT this.store_id, strftime(this.first_day, '%Y-%m') AS sale_month, this.taken AS turnover,
       earlier.taken AS prior_turnover,
       CASE WHEN earlier.taken > 0 THEN this.taken / earlier.taken END::DOUBLE AS growth_factor,
       CASE WHEN sum(earlier.taken) OVER same_month > 0
            THEN sum(this.taken) OVER same_month / sum(earlier.taken) OVER same_month
       END::DOUBLE AS chain_growth_factor
FROM monthly this
JOIN monthly earlier
  ON earlier.store_id = this.store_id AND earlier.first_day = this.first_day - INTERVAL 1 YEAR
WINDOW same_month AS (PARTITION BY this.first_day)
