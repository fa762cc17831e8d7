-- The company reports that match a fund NAV one year away.
-- uses: current_holdings, current_transactions, dim_fund, fct_fund_nav
WITH totals AS (
    SELECT fund_name, report_date, sum(company_valuation) AS total FROM current_holdings GROUP BY ALL
), candidates AS (
    SELECT fund_name, filed.report_date AS filed_date, likely.report_date AS likely_date, total, nav,
           fund_size::HUGEINT AS d,
           total::HUGEINT * (
               SELECT coalesce(sum(commitment_amount), 0) * 1000000 FROM current_transactions t
               WHERE t.fund_name = likely.fund_name AND t.transaction_date <= likely.report_date
           )::HUGEINT AS n
    FROM (FROM totals ANTI JOIN fct_fund_nav USING (fund_name, report_date)) filed
    JOIN (FROM fct_fund_nav ANTI JOIN totals USING (fund_name, report_date)) likely USING (fund_name)
    JOIN (FROM dim_fund QUALIFY count(*) OVER (PARTITION BY fund_name) = 1) USING (fund_name)
    WHERE fund_size > 0 AND nav <> 0 AND abs(year(filed.report_date) - year(likely.report_date)) = 1
      AND strftime(filed.report_date, '%m%d') = strftime(likely.report_date, '%m%d')
)
SELECT fund_name, filed_date, likely_date, total::DECIMAL(20, 2) AS total_company_valuation,
       ((2 * abs(n) + d) // (2 * d) * sign(n))::DECIMAL(38, 0) * 0.000001 AS scaled_total, nav AS fund_nav
FROM candidates
WHERE abs(scaled_total - nav) <= 0.005
