-- The NAV rows whose valuation day also had cashflows.
-- uses: fct_fund_nav, current_transactions
SELECT n.fund_name, report_date, valuation_date, sum(transaction_amount)::DECIMAL(20, 2) AS same_day_cashflow, nav,
       (nav - same_day_cashflow)::DECIMAL(20, 2) AS nav_if_reflected
FROM fct_fund_nav n JOIN current_transactions t ON t.fund_name = n.fund_name AND transaction_date = valuation_date
WHERE report_date IS NOT NULL AND transaction_type IN ('Call', 'Distribution')
GROUP BY n.fund_name, report_date, valuation_date, nav
HAVING same_day_cashflow <> 0
