-- Method 2. DuckDB divides decimals as doubles, so the rounding is done in whole millionths.
-- uses: current_holdings, fct_fund_nav
WITH terms AS (
    SELECT h.*, nav, sum(company_valuation) OVER (PARTITION BY fund_name, report_date) AS total
    FROM current_holdings h JOIN fct_fund_nav USING (fund_name, report_date)
), fractions AS (
    SELECT *, company_valuation::HUGEINT * (nav * 1000000)::HUGEINT AS n, nullif(total, 0)::HUGEINT AS d FROM terms
)
SELECT company_nav_key, fund_key, company_key, fund_name, company_id, company_name, report_date_key, report_date,
       nav AS fund_nav, total::DECIMAL(20, 2) AS total_company_valuation, nav::DOUBLE / d AS ownership_pct,
       company_valuation,
       ((2 * abs(n) + abs(d)) // (2 * abs(d)) * sign(n) * sign(d))::DECIMAL(38, 0) * 0.000001 AS investor_company_nav
FROM fractions
