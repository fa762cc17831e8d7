-- The failures of each advisory check.
-- uses: row_count_audit, sign_convention_check, assert_duplicate_companies, reconcile_nav
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_' || source_table, 'equal_row_count', '*', (raw_rows <> staged_rows)::BIGINT FROM row_count_audit
    UNION ALL SELECT 'stg_fund_data', 'accepted_values', 'transaction_type', count(*)
        FROM fund_data WHERE transaction_type NOT IN ('Commitment', 'Call', 'Distribution', 'Valuation')
    UNION ALL SELECT 'stg_company_data', 'accepted_values', 'transaction_type', count(*)
        FROM company_data WHERE transaction_type <> 'Valuation'
    UNION ALL SELECT 'stg_fund_data', 'sign_convention', 'transaction_amount', count(*) FROM sign_convention_check
    UNION ALL SELECT 'stg_fund_data', 'non_zero', 'fund_size', count(*) FROM stg_fund_data WHERE fund_size = 0
    UNION ALL SELECT 'dim_company', 'one_name_per_id', 'company_id', count(company_id) FROM assert_duplicate_companies
    UNION ALL SELECT 'dim_company', 'one_id_per_name', 'company_name', count(company_name)
        FROM (SELECT company_name FROM company_data GROUP BY company_name HAVING min(company_id) < max(company_id))
    UNION ALL SELECT 'reconciliation', 'nav_reconciles', 'residual', count(*) FROM reconcile_nav WHERE status = 'differs'
) AS t(table_name, check_name, column_name, failures)
