-- Quarter-end implied NAV by strategy and sector, without the plug and without conflicting entities.
-- uses: fct_company_nav_implied, dim_fund, dim_company, dim_date
SELECT calendar_quarter_label, fund_strategy, sector,
       count(*) AS holding_count, sum(investor_company_nav) AS investor_nav
FROM fct_company_nav_implied
JOIN (FROM dim_fund QUALIFY count(*) OVER (PARTITION BY fund_name) = 1) USING (fund_name)
JOIN (FROM dim_company QUALIFY count(*) OVER (PARTITION BY company_id) = 1) USING (company_id)
JOIN dim_date ON calendar_date = report_date
WHERE is_quarter_end AND NOT is_other_assets
GROUP BY ALL
