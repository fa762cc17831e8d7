-- Rows and failed checks per table.
-- uses: data_test_run
WITH sizes (table_name, row_count) AS (
    SELECT 'stg_fund_data', count(*) FROM stg_fund_data
    UNION ALL SELECT 'stg_company_data', count(*) FROM stg_company_data
    UNION ALL SELECT 'dim_fund', count(*) FROM dim_fund
    UNION ALL SELECT 'dim_company', count(*) FROM dim_company
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'fct_fund_transaction', count(*) FROM fct_fund_transaction
    UNION ALL SELECT 'fct_company_valuations', count(*) FROM fct_company_valuations
    UNION ALL SELECT 'fct_fund_nav', count(*) FROM fct_fund_nav
    UNION ALL SELECT 'fct_company_nav', count(*) FROM fct_company_nav
    UNION ALL SELECT 'fct_company_nav_implied', count(*) FROM fct_company_nav_implied
)
SELECT table_name, if(table_name LIKE 'stg%', 'preparation', 'presentation') AS layer, row_count, count(*) AS checks,
       count(*) FILTER (failures > 0) AS failed_checks, min(status) AS status
FROM sizes JOIN data_test_run USING (table_name)
GROUP BY ALL
