-- The failures of each check of the transaction facts.
-- uses: dim_date, dim_fund, dim_company, fct_fund_transaction, fct_company_valuations
WITH f AS (FROM fct_fund_transaction), c AS (FROM fct_company_valuations)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'fct_fund_transaction', * FROM (
        SELECT 'not_null', * FROM (UNPIVOT (
            SELECT count(*) - count(COLUMNS([
                'fund_transaction_key', 'fund_key', 'transaction_date_key', 'transaction_type', 'transaction_index',
                'transaction_date', 'is_latest_restatement'
            ])) FROM f) ON COLUMNS(*))
        UNION ALL SELECT 'unique', 'fund_transaction_key', count(*)
            FROM (SELECT 1 FROM f GROUP BY fund_transaction_key HAVING count(*) > 1)
        UNION ALL SELECT 'unique_combination', '*', count(*) FROM (
            SELECT 1 FROM f GROUP BY fund_name, transaction_type, transaction_date, transaction_index HAVING count(*) > 1)
        UNION ALL SELECT 'relationships', 'fund_key', count(*) FROM f ANTI JOIN dim_fund USING (fund_key)
        UNION ALL SELECT 'relationships', 'transaction_date_key', count(transaction_date_key)
            FROM f ANTI JOIN dim_date ON date_key = transaction_date_key
        UNION ALL SELECT 'accepted_values', 'transaction_type', count(*)
            FROM f WHERE transaction_type NOT IN ('Commitment', 'Call', 'Distribution', 'Valuation')
    )
    UNION ALL SELECT 'fct_company_valuations', * FROM (
        SELECT 'not_null', * FROM (UNPIVOT (
            SELECT count(*) - count(COLUMNS(
                ['company_transaction_key', 'fund_key', 'company_key', 'transaction_date_key', 'is_latest_restatement']
            )) FROM c) ON COLUMNS(*))
        UNION ALL SELECT 'unique', 'company_transaction_key', count(*)
            FROM (SELECT 1 FROM c GROUP BY company_transaction_key HAVING count(*) > 1)
        UNION ALL SELECT 'unique_combination', '*', count(*) FROM (
            SELECT 1 FROM c GROUP BY fund_name, company_id, transaction_type, transaction_date, transaction_index
            HAVING count(*) > 1)
        UNION ALL SELECT 'relationships', 'fund_key', count(*) FROM c ANTI JOIN dim_fund USING (fund_key)
        UNION ALL SELECT 'relationships', 'company_key', count(*) FROM c ANTI JOIN dim_company USING (company_key)
        UNION ALL SELECT 'relationships', 'transaction_date_key', count(transaction_date_key)
            FROM c ANTI JOIN dim_date ON date_key = transaction_date_key
        UNION ALL SELECT 'accepted_values', 'transaction_type', count(*) FROM c WHERE transaction_type <> 'Valuation'
    )
) AS t(table_name, check_name, column_name, failures)
