-- Method 2 from the raw amounts, rounded in whole millionths.
-- uses: report_fund_nav
WITH kept AS (
    SELECT DISTINCT ON (fund_name, company_id, transaction_date)
           fund_name, company_name, transaction_date AS report_date, transaction_amount AS amount
    FROM company_data
    WHERE transaction_type = 'Valuation'
    ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, company_name NULLS LAST
), fractions AS (
    SELECT *, sum(amount) OVER (PARTITION BY fund_name, report_date) AS total,
           (amount::DECIMAL(38, 4) * 10000)::HUGEINT * (nav * 1000000)::HUGEINT AS n,
           nullif(total * 10000, 0)::HUGEINT AS d
    FROM kept JOIN report_fund_nav USING (fund_name, report_date)
)
SELECT fund_name, company_name, report_date, nav AS fund_nav, total::DECIMAL(24, 4) AS total_company_valuation,
       nav::DOUBLE / nullif(total, 0) AS ownership_pct, amount AS company_valuation,
       ((2 * abs(n) + abs(d)) // (2 * abs(d)) * sign(n) * sign(d))::DECIMAL(38, 0) * 0.000001 AS company_nav
FROM fractions
