-- The failures of each check of the NAV facts.
-- uses: dim_date, dim_fund, dim_company, fct_fund_nav, fct_company_nav, fct_company_nav_implied
WITH f AS (FROM fct_fund_nav), m1 AS (FROM fct_company_nav), m2 AS (FROM fct_company_nav_implied)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'fct_fund_nav', * FROM (
        SELECT 'not_null', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE fund_name)) FROM f) ON COLUMNS(*))
        UNION ALL SELECT 'unique', 'fund_nav_key', count(*) FROM (SELECT 1 FROM f GROUP BY fund_nav_key HAVING count(*) > 1)
        UNION ALL SELECT 'relationships', 'fund_key', count(*) FROM f ANTI JOIN dim_fund USING (fund_key)
        UNION ALL SELECT 'relationships', 'report_date_key', count(report_date_key)
            FROM f ANTI JOIN dim_date ON date_key = report_date_key
    )
    UNION ALL SELECT 'fct_company_nav', * FROM (
        SELECT 'not_null', * FROM (UNPIVOT (
            SELECT count(*) - count(COLUMNS(* EXCLUDE (fund_name, company_id, company_name))) FROM m1) ON COLUMNS(*))
        UNION ALL SELECT 'unique', 'company_nav_key', count(*)
            FROM (SELECT 1 FROM m1 GROUP BY company_nav_key HAVING count(*) > 1)
        UNION ALL SELECT 'unique_combination', '*', count(*)
            FROM (SELECT 1 FROM m1 GROUP BY fund_name, company_id, report_date HAVING count(*) > 1)
        UNION ALL SELECT 'relationships', 'fund_key', count(*) FROM m1 ANTI JOIN dim_fund USING (fund_key)
        UNION ALL SELECT 'relationships', 'company_key', count(*) FROM m1 ANTI JOIN dim_company USING (company_key)
        UNION ALL SELECT 'relationships', 'report_date_key', count(report_date_key)
            FROM m1 ANTI JOIN dim_date ON date_key = report_date_key
    )
    UNION ALL SELECT 'fct_company_nav_implied', * FROM (
        SELECT 'not_null', * FROM (UNPIVOT (
            SELECT count(*) - count(COLUMNS(* EXCLUDE (fund_name, company_id, company_name, report_date, company_valuation)))
            FROM m2) ON COLUMNS(*))
        UNION ALL SELECT 'unique', 'company_nav_key', count(*)
            FROM (SELECT 1 FROM m2 GROUP BY company_nav_key HAVING count(*) > 1)
        UNION ALL SELECT 'unique_combination', '*', count(*)
            FROM (SELECT 1 FROM m2 GROUP BY fund_name, company_id, report_date HAVING count(*) > 1)
        UNION ALL SELECT 'relationships', 'fund_key', count(*) FROM m2 ANTI JOIN dim_fund USING (fund_key)
        UNION ALL SELECT 'relationships', 'company_key', count(*) FROM m2 ANTI JOIN dim_company USING (company_key)
        UNION ALL SELECT 'relationships', 'report_date_key', count(report_date_key)
            FROM m2 ANTI JOIN dim_date ON date_key = report_date_key
    )
) AS t(table_name, check_name, column_name, failures)
