-- The flagged rows of method 1, per fund.
-- uses: fct_company_nav, current_transactions
SELECT fund_name, count(DISTINCT report_date) AS report_count, count(DISTINCT company_nav_key) AS valuation_count,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date, (
           SELECT min(transaction_date) FROM current_transactions t
           WHERE t.fund_name = c.fund_name AND commitment_amount <> 0
       ) AS first_commitment_date
FROM fct_company_nav c
WHERE is_pre_commitment_valuation
GROUP BY fund_name
