-- Method 2 with the nearest fund NAV within seven days, where the day itself has none.
-- uses: current_holdings, fct_fund_nav
WITH unmatched AS (
    SELECT *, nullif(sum(company_valuation) OVER (PARTITION BY fund_name, report_date), 0)::HUGEINT AS d
    FROM current_holdings ANTI JOIN fct_fund_nav USING (fund_name, report_date)
), nearest AS (
    SELECT DISTINCT ON (company_nav_key) h.fund_name, company_id, h.report_date, f.report_date AS nav_date,
           nav AS fund_nav, company_valuation, company_valuation::HUGEINT * (nav * 1000000)::HUGEINT AS n, d
    FROM unmatched h JOIN fct_fund_nav f ON f.fund_name = h.fund_name AND abs(f.report_date - h.report_date) <= 7
    ORDER BY abs(f.report_date - h.report_date), f.report_date
)
SELECT * EXCLUDE (n, d),
       ((2 * abs(n) + abs(d)) // (2 * abs(d)) * sign(n) * sign(d))::DECIMAL(38, 0) * 0.000001 AS investor_company_nav
FROM nearest
