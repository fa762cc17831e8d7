-- The terms of both company NAV facts per fund and date, rounded in whole millionths.
-- uses: fct_company_nav, fct_company_nav_implied
WITH m1 AS (
    SELECT fund_name, report_date, cumulative_commitment_amount, fund_size,
           (cumulative_commitment_amount * 1000000)::HUGEINT AS n1, nullif(fund_size, 0)::HUGEINT AS d1
    FROM (SELECT DISTINCT fund_name, report_date, cumulative_commitment_amount FROM fct_company_nav)
    JOIN dim_fund USING (fund_name)
), m2 AS (
    SELECT DISTINCT fund_name, report_date, fund_nav, total_company_valuation,
           (fund_nav * 1000000)::HUGEINT AS n2, nullif(total_company_valuation, 0)::HUGEINT AS d2
    FROM fct_company_nav_implied
)
SELECT fund_name, report_date, cumulative_commitment_amount, fund_size,
       (((2 * abs(n1) + abs(d1)) // (2 * abs(d1)) * sign(n1) * sign(d1))::DECIMAL(38, 0) * 0.0001)::DECIMAL(28, 4)
           AS method_1_ownership_pct,
       fund_nav, total_company_valuation,
       (((2 * abs(n2) + abs(d2)) // (2 * abs(d2)) * sign(n2) * sign(d2))::DECIMAL(38, 0) * 0.0001)::DECIMAL(28, 4)
           AS method_2_ownership_pct,
       method_2_ownership_pct - method_1_ownership_pct AS gap_pct
FROM m1 FULL JOIN m2 USING (fund_name, report_date)
