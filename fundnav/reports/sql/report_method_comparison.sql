-- The two company NAV facts, joined holding by holding.
-- uses: fct_company_nav, fct_company_nav_implied
WITH m1 AS (
    SELECT *, (cumulative_commitment_amount * 1000000)::HUGEINT AS n1, nullif(fund_size, 0)::HUGEINT AS d1
    FROM fct_company_nav
), m2 AS (
    SELECT *, (fund_nav * 1000000)::HUGEINT AS n2, nullif(total_company_valuation, 0)::HUGEINT AS d2
    FROM fct_company_nav_implied
)
SELECT fund_name, ifnull(m1.company_name, m2.company_name) AS company_name, report_date,
       ifnull(m1.company_valuation, m2.company_valuation) AS company_valuation,
       (((2 * abs(n1) + abs(d1)) // (2 * abs(d1)) * sign(n1) * sign(d1))::DECIMAL(38, 0) * 0.0001)::DECIMAL(28, 4)
           AS method_1_ownership_pct,
       (((2 * abs(n2) + abs(d2)) // (2 * abs(d2)) * sign(n2) * sign(d2))::DECIMAL(38, 0) * 0.0001)::DECIMAL(28, 4)
           AS method_2_ownership_pct,
       m1.investor_company_nav AS method_1_nav, m2.investor_company_nav AS method_2_nav,
       round(method_2_nav - method_1_nav, 2) AS difference,
       if(m2.fund_key IS NULL, 'method 1 only - no fund NAV on this date', if(m1.fund_key IS NULL, 'method 2 only',
          if(abs(method_2_nav - method_1_nav) <= 0.005, 'agrees', 'differs'))) AS comparison
FROM m1 FULL JOIN m2 USING (fund_name, company_key, report_date)
