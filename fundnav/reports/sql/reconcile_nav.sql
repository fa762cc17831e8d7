-- Fund NAV against summed method 1 NAV.
-- uses: fct_fund_nav, fct_company_nav
SELECT fund_name, report_date, nav AS fund_nav, count(company_nav_key) AS company_rows,
       sum(investor_company_nav) AS company_nav_total, nav - company_nav_total AS residual,
       CASE WHEN company_rows = 0 THEN 'fund only' WHEN nav IS NULL THEN 'companies only'
            WHEN abs(residual) <= 0.005 THEN 'agrees' ELSE 'differs' END AS status
FROM fct_fund_nav FULL JOIN fct_company_nav USING (fund_name, report_date)
WHERE fund_name IS NOT NULL AND report_date IS NOT NULL
GROUP BY fund_name, report_date, nav
