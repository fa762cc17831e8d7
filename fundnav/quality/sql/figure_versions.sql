-- The highest amount of each numbered version.
-- uses: raw_rows
SELECT source_table, fund_name, company_id, transaction_type, transaction_date,
       transaction_index AS version, max(transaction_amount) AS amount
FROM raw_rows
WHERE transaction_index IS NOT NULL
GROUP BY ALL
