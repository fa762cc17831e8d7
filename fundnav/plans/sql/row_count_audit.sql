-- The rows of each layer.
-- uses: fct_fund_transaction, fct_company_valuations
SELECT *, if(raw_rows = staged_rows AND staged_rows = fact_rows, 'pass', 'fail') AS status
FROM (
    SELECT 'fund_data' AS source_table, count(*) AS raw_rows, (SELECT count(*) FROM stg_fund_data) AS staged_rows,
           (SELECT count(*) FROM fct_fund_transaction) AS fact_rows,
           (SELECT count(*) FROM fct_fund_transaction WHERE is_latest_restatement) AS current_rows,
           count(*) FILTER (transaction_amount <> round(transaction_amount, 2)) AS rounded_rows
    FROM fund_data
    UNION ALL
    SELECT 'company_data', count(*), (SELECT count(*) FROM stg_company_data),
           (SELECT count(*) FROM fct_company_valuations),
           (SELECT count(*) FROM fct_company_valuations WHERE is_latest_restatement),
           count(*) FILTER (transaction_amount <> round(transaction_amount))
    FROM company_data
)
