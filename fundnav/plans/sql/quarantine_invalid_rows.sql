-- The raw rows that break a rule, as of 2025-03-31.
-- uses: raw_rows
SELECT source_table, fund_name, company_id, transaction_type, transaction_index, transaction_date, transaction_amount,
       list_sort(list_distinct([
           if(fund_name IS NULL, 'missing_fund_name', NULL),
           if(NOT is_fund AND company_id IS NULL, 'missing_company_id', NULL),
           if(is_fund AND fund_size IS NULL, 'missing_fund_size', NULL),
           if(is_fund AND transaction_type IS NULL, 'missing_transaction_type', NULL),
           if(is_fund AND transaction_index IS NULL, 'missing_transaction_index', NULL),
           if(is_fund AND transaction_amount IS NULL, 'missing_transaction_amount', NULL),
           if(transaction_date BETWEEN '1990-01-01' AND '2025-04-01', NULL, 'invalid_date'),
           if(transaction_type <> 'Valuation'
              AND NOT (is_fund AND transaction_type IN ('Commitment', 'Call', 'Distribution')), 'unknown_type', NULL)
       ])) AS reasons
FROM (SELECT *, source_table = 'fund_data' AS is_fund FROM raw_rows)
WHERE len(reasons) > 0
