-- The breaks that are left after all deliveries.
-- uses: stream_fund_nav, incremental_company_nav
SELECT fund_name, report_date, nav AS fund_nav, sum(investor_company_nav) AS company_nav_total,
       nav - company_nav_total AS residual
FROM stream_fund_nav JOIN incremental_company_nav USING (fund_name, report_date)
GROUP BY fund_name, report_date, nav
HAVING abs(residual) > 0.005
