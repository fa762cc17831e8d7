-- The plug's part of each fund report, rounded in whole millionths.
-- uses: current_holdings, company_profiles, fct_fund_nav
WITH reports AS (
    SELECT fund_name, report_date, nav, sum(company_valuation) AS total,
           coalesce(sum(company_valuation) FILTER (is_plug), 0) AS plug,
           plug::HUGEINT * (nav * 1000000)::HUGEINT AS n, nullif(total, 0)::HUGEINT AS d
    FROM current_holdings
    LEFT JOIN company_profiles USING (company_id)
    LEFT JOIN fct_fund_nav USING (fund_name, report_date)
    GROUP BY fund_name, report_date, nav
)
SELECT fund_name, report_date, total::DECIMAL(20, 2) AS total_company_valuation,
       plug::DECIMAL(20, 2) AS plug_valuation, nav AS fund_nav, plug::DOUBLE / d AS plug_share,
       ((2 * abs(n) + abs(d)) // (2 * abs(d)) * sign(n) * sign(d))::DECIMAL(38, 0) * 0.000001 AS plug_nav
FROM reports
