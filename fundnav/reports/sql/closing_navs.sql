-- Each fund's latest NAV on or before 2024-12-31.
-- uses: fct_fund_nav
SELECT fund_name, arg_max(nav, report_date) AS nav
FROM fct_fund_nav
WHERE fund_name IS NOT NULL AND report_date <= '2024-12-31'
GROUP BY fund_name
