-- The versions that several rows claim.
-- uses: raw_rows
FROM (
    SELECT source_table, fund_name, company_id, transaction_type, transaction_date, transaction_index,
           count(*) AS row_count, min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount,
           count(DISTINCT [transaction_amount]) > 1 AS is_conflicting,
           1 = rank() OVER (
               PARTITION BY source_table, fund_name, company_id, transaction_type, transaction_date
               ORDER BY transaction_index DESC NULLS LAST
           ) AS affects_current
    FROM raw_rows
    GROUP BY 1, 2, 3, 4, 5, 6
)
WHERE row_count > 1
