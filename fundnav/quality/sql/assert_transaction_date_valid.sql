-- The rows with an unusable date, as of 2025-03-31.
-- uses: raw_rows
SELECT source_table, fund_name, transaction_date
FROM raw_rows
WHERE (transaction_date BETWEEN '1990-01-01' AND '2025-04-01') IS NOT TRUE
