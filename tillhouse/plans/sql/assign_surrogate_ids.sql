-- All sales numbered by first batch, then by their key as text.
SELECT *, row_number() OVER (ORDER BY first_batch, row_key) AS row_id
FROM (
    SELECT sale_id::VARCHAR AS row_key, min(coalesce(batch_id, 0)) AS first_batch
    FROM (FROM receipt_lines UNION ALL BY NAME FROM receipt_line_batches)
    WHERE sale_id IS NOT NULL
    GROUP BY ALL
)
