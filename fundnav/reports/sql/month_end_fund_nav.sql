-- Each fund's latest NAV at every month end from January 2015 to March 2025.
-- uses: fct_fund_nav
SELECT DISTINCT ON (fund_name, month_end_date) fund_name, last_day(month) AS month_end_date, report_date AS nav_date,
       valuation_date, (month_end_date - valuation_date)::INT AS valuation_age_days, nav
FROM fct_fund_nav JOIN generate_series(DATE '2015-01-01', DATE '2025-03-01', INTERVAL 1 MONTH) AS t(month)
  ON report_date <= last_day(month)
WHERE fund_name IS NOT NULL
ORDER BY report_date DESC
