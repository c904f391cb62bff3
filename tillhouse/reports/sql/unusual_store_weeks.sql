-- Weeks more than five median deviations from their store's median.
WITH weekly AS (
    SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start,
           coalesce(sum(units_sold), 0)::BIGINT AS units
    FROM receipt_lines JOIN stores USING (store_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(units::DOUBLE) OVER (PARTITION BY store_id) AS median_units FROM weekly
), spread AS (
    SELECT *, median(abs(units - median_units)) OVER (PARTITION BY store_id) AS median_deviation
    FROM centred
)
SELECT *, (units - median_units) / median_deviation AS score
FROM spread
WHERE median_deviation > 0 AND abs(units - median_units) > 5 * median_deviation
