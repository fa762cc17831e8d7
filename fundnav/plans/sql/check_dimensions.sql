-- The failures of each check of the dimensions.
-- uses: dim_date, dim_fund, dim_company
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'dim_date', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(
            ['date_key', 'calendar_date', 'calendar_quarter_label', 'is_month_end', 'is_quarter_end', 'is_year_end']
        )) FROM dim_date) ON COLUMNS(*))
    UNION ALL SELECT 'dim_fund', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['fund_key', 'fund_name', 'ownership_pct'])) FROM dim_fund) ON COLUMNS(*))
    UNION ALL SELECT 'dim_company', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['company_key', 'company_id', 'company_name', 'is_other_assets']))
        FROM dim_company) ON COLUMNS(*))
    UNION ALL SELECT 'dim_date', 'unique', 'date_key', count(*)
        FROM (SELECT 1 FROM dim_date GROUP BY date_key HAVING count(date_key) > 1)
    UNION ALL SELECT 'dim_date', 'unique', 'calendar_date', count(*)
        FROM (SELECT 1 FROM dim_date GROUP BY calendar_date HAVING count(calendar_date) > 1)
    UNION ALL SELECT 'dim_fund', 'unique', 'fund_key', count(*)
        FROM (SELECT 1 FROM dim_fund GROUP BY fund_key HAVING count(fund_key) > 1)
    UNION ALL SELECT 'dim_fund', 'unique', 'fund_name', count(*)
        FROM (SELECT 1 FROM dim_fund GROUP BY fund_name HAVING count(fund_name) > 1)
    UNION ALL SELECT 'dim_company', 'unique', 'company_key', count(*)
        FROM (SELECT 1 FROM dim_company GROUP BY company_key HAVING count(company_key) > 1)
    UNION ALL SELECT 'dim_company', 'unique', 'company_id', count(*)
        FROM (SELECT 1 FROM dim_company GROUP BY company_id HAVING count(company_id) > 1)
    UNION ALL SELECT 'dim_fund', 'accepted_values', 'fund_strategy', count(*)
        FROM dim_fund WHERE fund_strategy NOT IN ('Private Equity', 'Venture Capital')
) AS t(table_name, check_name, column_name, failures)
