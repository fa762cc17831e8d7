-- Method 1 NAV per real company and date.
-- uses: fct_company_nav, dim_fund, real_company_rows
SELECT company_id, report_date, min(company_name) AS company_name, sum(investor_company_nav) AS exposure,
       count(DISTINCT fund_name) AS fund_count, count(*) - count(investor_company_nav) AS unscaled_fund_count,
       count(*) FILTER (is_pre_commitment_valuation) AS pre_commitment_fund_count
FROM fct_company_nav SEMI JOIN real_company_rows USING (company_id)
WHERE fund_name IN (SELECT fund_name FROM dim_fund GROUP BY fund_name HAVING count(*) = 1)
GROUP BY company_id, report_date
