-- The failures of each check of the staging layer.
-- uses: stg_fund_data, stg_company_data, assert_duplicate_companies, assert_transaction_date_valid
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_fund_data', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(
            ['fund_name', 'fund_size', 'transaction_type', 'transaction_index', 'transaction_date', 'transaction_amount']
        )) FROM stg_fund_data) ON COLUMNS(*))
    UNION ALL SELECT 'stg_company_data', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['fund_name', 'company_id'])) FROM stg_company_data) ON COLUMNS(*))
    UNION ALL SELECT 'stg_company_data', 'duplicate_companies', 'company_id', count(*) FROM assert_duplicate_companies
    UNION ALL SELECT 'stg_fund_data', 'transaction_date_valid', 'transaction_date', count(*)
        FROM assert_transaction_date_valid
) AS t(table_name, check_name, column_name, failures)
